"""Small made-up pages whose elements are labelled as main text or as the rest of the page.

They stand for common layouts, from semantic elements to bare paragraphs. ``{12}`` is a
stretch of twelve words: only the amount of text matters, not what it says.
"""

from __future__ import annotations

import re

_LAYOUTS = [
    # Semantic elements
    """<header data-label="rest"><h1>{2}</h1><p>{6}</p></header><nav data-label="rest"><a>{1}</a><li><a>{2}</a></nav>
    <article data-label="text"><h1>{7}</h1><p>{60}</p><p>{1}</p><p>{35} <a>{2}</a> {9}</p><h2>{3}</h2><p>{4}</p></article>
    <aside data-label="rest"><h3>{2}</h3><p>{25}</p></aside><footer data-label="rest"><p>{14}</p></footer>""",
    """<nav data-label="rest"><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></nav><div class="ad" data-label="rest">{30}</div>
    <article data-label="text"><h1>{8}</h1><p>{2}</p><p>{90}</p><p>{12}</p></article><footer data-label="rest">{20}</footer>""",
    """<div class="banner" data-label="rest">{5}</div><main data-label="text"><p>{3}</p><p>{45}</p><ul><li>{6}</li><li>{1}</li></ul>
    <div class="share" data-label="rest"><a>{1}</a> <a>{1}</a></div><p>{20}</p></main><footer data-label="rest"><p>{40}</p></footer>""",
    # Names of the whole page or its topic on elements around the text
    """<body class="has-sidebar"><header data-label="rest">{4}</header><div class="content sidebar-right"><article class="post tag-travel"
    data-label="text"><h1>{6}</h1><p>{50}</p><p>{3}</p></article><aside data-label="rest"><p>{20}</p></aside></div></body>""",
    # Adverts, forms, notices and reader comments inside the article
    """<article data-label="text"><h1>{5}</h1><p>{50}</p><div class="advert" data-label="rest">{18}</div><p>{7}</p><p>{33}</p>
    <form data-label="rest"><label>{3}</label><p>{12}</p></form>
    <section class="comments" data-label="rest"><h3>{2}</h3><p>{40}</p><p>{3}</p></section></article>""",
    """<div id="cookie-notice" data-label="rest"><p>{28}</p></div><main data-label="text"><article><h2>{6}</h2><p>{70}</p>
    <aside data-label="rest"><p>{15}</p></aside><p>{1}</p></article></main><div id="comments" data-label="rest"><p>{55}</p><p>{8}</p></div>""",
    # Containers known by name only
    """<div id="header" data-label="rest"><a>{2}</a> {4}</div><div id="menu" data-label="rest"><a>{1}</a><br><a>{2}</a></div>
    <div id="content" data-label="text"><h1>{6}</h1><p>{48}</p><p>{2}</p><p>{22}</p></div>
    <div class="sidebar" data-label="rest"><p>{30}</p><p><a>{4}</a></p></div><div id="footer" data-label="rest">{11}</div>""",
    """<div class="top-nav" data-label="rest"><a>{3}</a></div><div class="post" data-label="text"><p>{5}</p><p>{64}</p><table><td>{2}<td>{3}</table>
    </div><div class="related" data-label="rest"><p>{16}</p></div><div class="newsletter" data-label="rest"><p>{21}</p></div>""",
    """<div class="story-body" data-label="text"><p>{15}</p><p>{4}</p><div class="social" data-label="rest">{6}</div><p>{80}</p></div>
    <div class="footer" data-label="rest"><p>{35}</p><p>{2}</p></div>""",
    # No marks at all: length, links and neighbours tell
    """<div data-label="rest"><a>{1}</a> <a>{1}</a> <a>{2}</a></div><div data-label="text"><h1>{7}</h1><p>{55}</p><p>{40}</p><p>{6}</p><p>{30}</p></div>
    <div data-label="rest"><a>{2}</a> {1}</div><div data-label="rest">{3}</div>""",
    """<table data-label="rest"><td><a>{2}</a><td><a>{1}</a></table><p data-label="text">{38}</p><p data-label="text">{52} <a>{1}</a></p>
    <p data-label="text">{19}</p><p data-label="rest"><a>{4}</a></p><p data-label="rest"><a>{3}</a> {1}</p>""",
    """<div data-label="rest">{2}</div><div data-label="rest"><a>{3}</a></div><div data-label="text"><p>{25}</p><p>{3}</p><p>{44}</p></div>
    <div data-label="rest"><a>{5}</a></div><div data-label="rest">{4}</div>""",
    """<p data-label="text">{18}</p><p data-label="text">{31}</p>""",
    """<p data-label="text">{8}</p>""",
    """<h1 data-label="text">{6}</h1><p data-label="text">{14}</p><p data-label="text">{70}</p><p data-label="text">{9}</p>""",
    """<article data-label="text"><h1>{3}</h1><p>{2}</p><p>{1}</p></article>""",
    """<main data-label="text"><p>{1}</p><p>{17}</p><p>{2}</p></main>""",
    # Pages without main text
    """<nav data-label="rest"><a>{2}</a><a>{2}</a></nav><form data-label="rest"><p>{9}</p></form><footer data-label="rest"><p>{26}</p></footer>""",
]

_FILLER = "some words of a page that only stand for their number".split()


def _fill(m: re.Match) -> str:
    n = int(m[1])
    return " ".join((_FILLER * (n // len(_FILLER) + 1))[:n])


LABELLED_PAGES = [re.sub(r"\{(\d+)\}", _fill, page) for page in _LAYOUTS]
