-- Non-blank roster rows with the validation checks they fail, in order (DuckDB SQL).
WITH r AS (
    SELECT * FROM roster
    WHERE NOT (period IS NULL AND invoice_no IS NULL AND billing_no IS NULL AND store_id IS NULL
               AND data_channel IS NULL AND url_id IS NULL AND payment_date IS NULL AND note IS NULL
               AND expire_date IS NULL AND activated_date IS NULL AND product_count IS NULL
               AND onboard_date IS NULL)
)
SELECT period, invoice_no, billing_no, store_id, data_channel, url_id, payment_date, note, expire_date,
       activated_date, product_count, onboard_date,
       list_filter([
           CASE WHEN url_id IS NULL OR trim(url_id) = '' THEN 'no_slug' END,
           CASE WHEN store_id IS NULL THEN 'no_store_id' END,
           CASE WHEN NOT COALESCE(regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}')
                                  AND try_strptime(payment_date, '%Y-%m') IS NOT NULL, FALSE)
                THEN 'bad_payment_date' END,
           CASE WHEN onboard_date IS NOT NULL
                 AND NOT COALESCE(regexp_full_match(onboard_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                  AND try_strptime(onboard_date, '%d/%m/%Y') IS NOT NULL, FALSE)
                THEN 'bad_onboard_date' END,
           CASE WHEN product_count IS NULL OR product_count < 0 THEN 'bad_product_count' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM r
