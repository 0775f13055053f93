"""Labelled web pages on which the main-text model is trained.

Pages are put together from typical parts of web sites.  A part's label says
whether its text belongs to the article, so every page comes with the truth for
each of its elements.  The text itself is filler: only its amount matters.
"""

from __future__ import annotations

import random

# Elements around an article and what they usually hold, with the attributes sites give them.
AROUND = (
    ("nav", ("", 'class="menu"', 'id="nav"', 'role="navigation"', 'class="navbar"', 'class="breadcrumb"'), "links"),
    ("header", ("", 'class="site-header"', 'id="header"', 'role="banner"'), "links"),
    ("footer", ("", 'class="site-footer"', 'id="footer"', 'class="copyright"', 'role="contentinfo"'), "short"),
    ("aside", ("", 'class="sidebar"', 'class="related"', 'id="sidebar"', 'role="complementary"'), "mixed"),
    ("div", ('class="ad"', 'class="ads"', 'class="advert"', 'class="advertisement"', 'class="sponsored"', 'class="promo"',
             'class="banner"', 'id="ad-top"'), "mixed"),
    ("div", ('class="cookie-notice"', 'class="cookie"', 'class="consent"', 'class="notice"', 'id="gdpr"',
             'class="alert"', 'class="popup"', 'class="modal"', 'class="disclaimer"'), "short"),
    ("div", ('class="sidebar"', 'class="widget"', 'class="related-posts"', 'class="recommended"', 'class="trending"',
             'class="tags"', 'id="menu"', 'class="pagination"'), "links"),
    ("div", ('class="comments"', 'id="comments"', 'class="comment-list"', 'class="replies"', 'id="disqus"',
             'class="discussion"'), "comments"),
    ("section", ('class="comments"', 'id="comments"', 'class="reader-comments"'), "comments"),
    ("form", ("", 'class="newsletter"', 'class="search"', 'class="login"', 'class="subscribe"', 'id="signup"'), "short"),
    ("ul", ('class="menu"', 'class="social"', 'class="share"', 'class="nav"'), "items"),
    ("div", ('class="header"', 'id="top"', 'class="footer"', 'id="footer"', 'class="share-buttons"', 'class="social"',
             'class="author-bio"', 'class="newsletter"'), "short"),
)
# Elements that hold an article.
ARTICLES = (("article", ("", 'class="post"', 'class="article"', 'role="article"', 'id="article"')),
            ("main", ("", 'class="content"', 'role="main"', 'id="main"')),
            ("div", ('class="content"', 'id="content"', 'class="post-body"', 'class="entry-content"', 'class="story"',
                     'class="article-body"', 'class="article-text"', 'class="text"', 'itemprop="articleBody"')),
            ("section", ("", 'class="content"', 'class="story"', 'class="body"')))


def _filler(rng: random.Random, least: int, most: int) -> str:
    return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(least, most)))


def _link(rng: random.Random) -> str:
    return f'<a href="/{rng.randint(1, 99)}">{_filler(rng, 1, 4)}</a>'


def _around(rng: random.Random) -> str:
    tag, attributes, holds = rng.choice(AROUND)
    paragraph = lambda least, most: f"<p>{_filler(rng, least, most)}</p>"
    inner = {
        "links": lambda: rng.choice(("<ul>{}</ul>", "{}", "<div>{}</div>")).format(
            "".join(f"<li>{_link(rng)}</li>" for _ in range(rng.randint(2, 9)))),
        "items": lambda: "".join(f"<li>{_link(rng)}</li>" for _ in range(rng.randint(2, 9))),
        "short": lambda: rng.choice((_filler(rng, 2, 25), paragraph(3, 25), _filler(rng, 2, 9) + _link(rng))),
        "mixed": lambda: rng.choice((_filler(rng, 3, 40), paragraph(5, 60), f"<h3>{_filler(rng, 1, 5)}</h3>{_link(rng)}")),
        "comments": lambda: f"<h3>{_filler(rng, 1, 3)}</h3>" + "".join(
            f'<div class="comment">{paragraph(5, 90)}</div>' for _ in range(rng.randint(1, 6))),
    }[holds]()
    return f'<{tag} {rng.choice(attributes)} data-label="other">{inner}</{tag}>'


def _article(rng: random.Random) -> str:
    tag, attributes = rng.choice(ARTICLES)
    parts = [rng.choice(("<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>", "")).format(_filler(rng, 2, 12))]
    for _ in range(rng.choice((1, 2, 4, 8, 16))):
        parts.append(rng.choices((
            f"<p>{_filler(rng, 1, 150)}</p>", f"<p>{_filler(rng, 5, 60)} {_link(rng)} {_filler(rng, 5, 60)}</p>",
            f"<h2>{_filler(rng, 1, 8)}</h2>", f"<blockquote>{_filler(rng, 5, 60)}</blockquote>",
            "<ul>" + "".join(f"<li>{_filler(rng, 2, 25)}</li>" for _ in range(4)) + "</ul>",
            f"<pre>{_filler(rng, 5, 50)}</pre>", f"<div>{_filler(rng, 10, 90)}</div>",
            f"<table><tr><td>{_filler(rng, 1, 6)}</td><td>{_filler(rng, 1, 6)}</td></tr></table>",
            f"<figure><figcaption>{_filler(rng, 3, 15)}</figcaption></figure>", _around(rng)),
            (12, 3, 2, 1, 1, 1, 1, 1, 1, 1))[0])
    return f'<{tag} {rng.choice(attributes)} data-label="article">{"".join(parts)}</{tag}>'


def labelled_pages(count: int = 600) -> list[str]:
    """``count`` pages whose elements say in ``data-label`` whether their text is the article's; inner labels win."""
    rng, pages = random.Random(7), []
    for _ in range(count):
        before, after = ("".join(_around(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
        body = before + _article(rng) + after
        for wrapper in rng.sample(('<div class="wrapper">{}</div>', '<div id="page">{}</div>', "<div>{}</div>"), rng.randint(0, 2)):
            body = wrapper.format(body)
        pages.append(f"<html><body>{body}</body></html>")
    return pages
