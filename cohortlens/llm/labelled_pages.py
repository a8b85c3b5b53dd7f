"""Made-up web pages whose blocks are labelled as main text or not, to train the extractor on.

Pages differ in layout, names and order of their parts, and in the length of
their texts.  Words are random letters: the extractor is to learn from markup
and shape, not from vocabulary.
"""

from __future__ import annotations

import random

#: Elements that hold the main text of a page.
MAIN = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main">', '<article class="post">', '<div class="entry-content">', '<section class="story">', '<div class="article-body">', '<div role="main">']
#: Elements that hold other texts, by kind.
OTHER = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<nav class="breadcrumb">', '<div class="navbar">'],
    "header": ["<header>", '<div class="header">', '<div id="top" class="masthead">', '<div class="site-header">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="footer">', '<footer class="site-footer">', '<div class="copyright">'],
    "sidebar": ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="related">', '<div class="widget">'],
    "notice": ['<div class="notice">', '<div class="cookie-notice">', '<div id="cookie-banner">', '<div class="popup">', '<div role="alert">', '<div class="consent">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div id="ad-top">', '<aside class="promo">', '<div class="sponsored">', '<div class="banner">'],
    "form": ["<form>", '<form class="search">', '<div class="newsletter"><form>', '<form id="login">', '<div class="subscribe">'],
    "comments": ['<div class="comments">', '<section id="comments">', '<div class="comment">', '<ol class="comment-list">', '<div class="replies">'],
}
#: Kinds that also turn up inside the main element.
INSIDE = ["advert", "sidebar", "comments", "form", "notice"]


def _closed(opening: str) -> str:
    names = [part.split()[0].strip(">") for part in opening.split("<") if part]
    return "".join(f"</{name}>" for name in reversed(names))


def _text(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choices("aeinorstlducmph", k=rng.randint(1, 9))) for _ in range(words)]
    return " ".join(made).capitalize() + rng.choice([".", ".", ".", "", "!", "?", ":"])


def _length(rng: random.Random) -> int:
    return rng.choice([1, 2, 4, 8, 15, 30, 60, 120])


def _other(rng: random.Random, kind: str) -> str:
    opening = rng.choice(OTHER[kind])
    if kind == "menu" or rng.random() < 0.15:
        inner = "".join(f"<li><a href='#'>{_text(rng, rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(2, 7)))
        inner = inner if opening.startswith(("<ul", "<ol")) else f"<ul>{inner}</ul>"
    else:
        tag = rng.choice(["p", "div", "span", "h3", "label"])
        inner = "".join(f"<{tag}>{_text(rng, _length(rng))}</{tag}>" for _ in range(rng.randint(1, 3)))
        inner = inner if rng.random() < 0.6 else _text(rng, _length(rng))
    return opening + inner + _closed(opening)


def labelled_page(rng: random.Random) -> str:
    """A page; elements with the attribute ``data-main`` hold main text and nothing else."""
    body = [f"<h1 data-main>{_text(rng, rng.randint(2, 10))}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 8)):
        tag = rng.choice(["p", "p", "p", "p", "h2", "blockquote", "li", "pre", "td"])
        text = _text(rng, _length(rng))
        body.append(f"<{tag} data-main>{f'<a>{text}</a>' if rng.random() < 0.05 else text}</{tag}>")
    for kind in rng.sample(INSIDE, rng.choice([0, 0, 1, 2])):
        body.insert(rng.randint(1, len(body)), _other(rng, kind))
    opening = rng.choice(MAIN)
    before = [_other(rng, k) for k in rng.sample(["menu", "header", "notice", "advert", "form", "sidebar"], rng.randint(0, 4))]
    after = [_other(rng, k) for k in rng.sample(["footer", "comments", "advert", "sidebar", "form", "menu"], rng.randint(0, 4))]
    title = f"<html><head><title>{_text(rng, rng.randint(2, 10))}</title></head><body>"
    return title + "".join([*before, opening, *body, _closed(opening), *after]) + "</body></html>"


def labelled_pages(n: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(n)]
