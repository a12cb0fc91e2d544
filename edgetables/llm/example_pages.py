"""Labelled pages for training, composed from common page layouts.

All words are made up.  ``data-main`` marks the elements that hold main text.
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren ta vu sel do pra ni gor bel ti mar os un de ra li ston er".split()

#: Ways to wrap each part of a page; {} is what it holds.
WRAPPERS = {
    "notice": ['<div class="cookie-notice">{}</div>', '<div id="consent" role="dialog">{}</div>', '<div class="banner alert">{}</div>',
               '<section class="notice">{}</section>', '<dialog open>{}</dialog>', '<div class="gdpr popup">{}</div>'],
    "header": ["<header>{}</header>", '<div id="header">{}</div>', '<div class="site-header top">{}</div>', '<div class="masthead">{}</div>'],
    "menu": ["<nav>{}</nav>", '<div class="menu">{}</div>', '<div id="navigation">{}</div>', '<div class="navbar">{}</div>',
             '<div class="breadcrumbs">{}</div>', "<menu>{}</menu>"],
    "advert": ['<div class="ad">{}</div>', '<div class="advert">{}</div>', '<aside class="ads sponsored">{}</aside>', '<div id="promo">{}</div>',
               '<div class="advertisement">{}</div>', '<section class="sponsor">{}</section>'],
    "sidebar": ["<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="secondary" class="widget">{}</div>', '<div class="related">{}</div>'],
    "form": ["<form>{}</form>", '<form class="newsletter">{}</form>', '<div class="subscribe signup"><form>{}</form></div>', '<form id="search">{}</form>'],
    "comments": ['<section id="comments">{}</section>', '<div class="comments">{}</div>', '<div class="comment-list">{}</div>',
                 '<ol class="commentlist"><li>{}</li></ol>', '<div id="disqus" class="discussion">{}</div>',
                 '<section class="comments"><article class="comment">{}</article></section>'],
    "footer": ["<footer>{}</footer>", '<div id="footer">{}</div>', '<div class="site-footer">{}</div>', '<div class="copyright">{}</div>'],
    "article": ["<article data-main>{}</article>", "<main data-main>{}</main>", "<main><article data-main>{}</article></main>",
                '<div class="content" data-main>{}</div>', '<div id="main-content" data-main>{}</div>', '<div class="post entry" data-main>{}</div>',
                '<div class="article-body" data-main>{}</div>', "<div data-main>{}</div>", "<table><tr><td data-main>{}</td></tr></table>",
                '<section class="story text" data-main>{}</section>', "<article data-main>{}</article>", "<article data-main>{}</article>"],
}


def example_page(pick: random.Random) -> str:
    """One page with an article and a random choice of everything that may surround it."""
    def words(least: int, most: int) -> str:
        out = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(least, most))]
        return " ".join(out).capitalize()

    def sentences(most: int) -> str:
        return " ".join(words(1, 25) + pick.choice(".....?!") for _ in range(pick.randint(1, most)))

    def links(most: int) -> str:
        items = [f'<a href="/{i}">{words(1, 3)}</a>' for i in range(pick.randint(2, most))]
        return pick.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", " | ".join(items), "<p>" + "</p><p>".join(items) + "</p>"])

    def part(kind: str, text: str) -> str:
        return pick.choice(WRAPPERS[kind]).format(text)

    def maybe(kind: str, text: str, chance: float = 0.5) -> str:
        return part(kind, text) if pick.random() < chance else ""

    plain = lambda: pick.choice([sentences(3), f"<p>{sentences(3)}</p>", f"<h3>{words(1, 4)}</h3><p>{sentences(2)}</p>"])
    form = lambda: f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>"
    paragraph = lambda: pick.choices([
        f"<p>{sentences(6)}</p>", f"<p>{words(1, 3)}.</p>", f"<p><b>{sentences(2)}<br>", f"<h2>{words(1, 8)}</h2>",
        f"<ul><li>{words(1, 12)}</li><li>{sentences(1)}</li></ul>", f"<blockquote>{sentences(3)}</blockquote>",
        f'<p>{sentences(2)} <a href="/x">{words(1, 3)}</a> {sentences(2)}</p>', f"<pre>{words(3, 20)}</pre>",
        f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>"], [12, 3, 2, 2, 1, 1, 2, 0.5, 0.5])[0]
    body = [paragraph() for _ in range(pick.randint(1, 14))]
    inner = [maybe("advert", plain(), 0.15), maybe("form", form(), 0.1), maybe("sidebar", links(5), 0.1), maybe("menu", links(4), 0.1)]
    for piece in filter(None, inner):
        body.insert(pick.randint(0, len(body)), piece)
    title = pick.choice([f"<h1>{words(1, 12)}</h1>", f"<header><h1>{words(1, 12)}</h1></header>", f"<h1>{sentences(2)}</h1>", ""])
    menu = part("menu", links(8))
    return "".join([
        "<html><body>", maybe("notice", plain(), 0.3), pick.choice([menu, part("header", words(1, 4) + menu), part("header", f"<h1>{words(1, 4)}</h1>") + menu, ""]),
        maybe("advert", plain()), maybe("sidebar", pick.choice([links(6), plain()]), 0.2), part("article", title + "".join(body)),
        maybe("form", form(), 0.2), maybe("comments", plain() + plain(), 0.35), maybe("sidebar", pick.choice([links(6), plain()]), 0.3),
        maybe("advert", plain(), 0.2), maybe("footer", pick.choice(["&copy; ", "", ""]) + pick.choice([plain(), links(5), words(1, 8)]), 0.85), "</body></html>"])


def example_pages(n: int = 500, seed: int = 1) -> list[str]:
    """The same ``n`` labelled pages for the same seed."""
    pick = random.Random(seed)
    return [example_page(pick) for _ in range(n)]
