"""Labelled sample pages for training the main-text model.

Pages are built from common layouts: a main part and, around and inside it,
the parts a reader would skip.  An element's ``data-main`` attribute labels
it and everything below it.  The words are invented and carry no meaning.
"""

from __future__ import annotations

from random import Random

MAIN = (("article", ""), ("main", ""), ("div", "content"), ("div", "main-content"), ("div", "post-body"),
        ("div", "entry"), ("section", "story"), ("div", "article-text"), ("div", "page-text"), ("div", ""))
MENUS = (("nav", ""), ("ul", "menu"), ("div", "navigation nav-bar"), ("div", "breadcrumb"), ("ul", "pagination pager"),
         ("div", "links toolbar"), ("div", "related recommended more"), ("div", "share social"), ("div", "tags"))
EXTRAS = (("header", ""), ("div", "header masthead"), ("div", "site-header top banner"), ("footer", ""),
          ("div", "footer bottom"), ("div", "copyright legal"), ("aside", ""), ("div", "sidebar side"),
          ("div", "widget aside"), ("div", "ad"), ("div", "ads advert"), ("div", "advertisement sponsored"),
          ("div", "promo sponsor"), ("ins", "adsbygoogle"), ("div", "notice"), ("div", "cookie-notice cookies"),
          ("div", "consent alert warning"), ("div", "message disclaimer"), ("div", "popup modal overlay"),
          ("form", ""), ("form", "search login"), ("div", "newsletter subscribe signup"), ("section", "comments"),
          ("div", "comments comment-list"), ("ol", "comment reply"), ("div", "discussion replies responses"))


def _sentence(random: Random, low: int, high: int) -> str:
    words = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(2, 9)))
             for _ in range(random.randint(low, high))]
    return " ".join(words).capitalize() + "."


def _element(random: Random, kind: tuple[str, str], inside: str, main: int | None) -> str:
    tag, names = kind
    attribute = random.choice(("class", "id")) if names else ""
    names = f' {attribute}="{names}"' if names else ""
    label = "" if main is None else f' data-main="{main}"'
    return f"<{tag}{names}{label}>{inside}</{tag}>"


def _menu(random: Random, kind: tuple[str, str]) -> str:
    links = "".join(f'<li><a href="#">{_sentence(random, 1, 3)}</a></li>' for _ in range(random.randint(3, 8)))
    return _element(random, kind, links if kind[0] == "ul" else f"<ul>{links}</ul>", 0)


def _extra(random: Random, kind: tuple[str, str]) -> str:
    texts = [_sentence(random, 3, 40) for _ in range(random.randint(1, 4))]
    item = "li" if kind[0] == "ol" else random.choice(("p", "div", "span"))
    if kind[0] == "form" or random.random() < 0.1:
        texts = [f"<label>{_sentence(random, 1, 3)}</label><input>" for _ in texts]
    inside = texts[0] if random.random() < 0.3 else "".join(f"<{item}>{t}</{item}>" for t in texts)
    return _element(random, kind, inside, 0)


def _main(random: Random, kind: tuple[str, str]) -> str:
    parts = [f"<h1>{_sentence(random, 2, 9)}</h1>"]
    for _ in range(random.randint(1, 9)):
        text = _sentence(random, 1, 90)
        shape = random.random()
        if shape < 0.1:
            parts.append(f"<h2>{_sentence(random, 2, 6)}</h2>")
        elif shape < 0.2:
            parts.append("<ul>" + "".join(f"<li>{_sentence(random, 2, 12)}</li>" for _ in range(4)) + "</ul>")
        elif shape < 0.25:
            parts.append(f"<blockquote><p>{text}</p></blockquote>")
        elif shape < 0.3:
            parts.append(f"<table><tr><td>{text}</td><td>{_sentence(random, 1, 3)}</td></tr></table>")
        elif shape < 0.35:
            parts.append(f"<pre><code>{text}</code></pre>")
        elif shape < 0.4:
            parts.append(f"<div>{text}</div>")
        else:
            word = random.choice(("b", "i", "em", "strong", "span", 'a href="#"'))
            parts.append(f"<p><{word}>{_sentence(random, 1, 4)}</{word.split()[0]}> {text}</p>")
    if random.random() < 0.5:
        parts.insert(random.randint(1, len(parts)), _extra(random, random.choice(EXTRAS)))
    return _element(random, kind, "".join(parts), 1)


def _bare(random: Random) -> str:
    """A page that is all main text, with little or no markup around it."""
    texts = [_sentence(random, 1, 60) for _ in range(random.randint(1, 5))]
    inside = texts[0] if len(texts) < 3 else "".join(f"<p>{t}</p>" for t in texts)
    if random.random() < 0.5:
        inside = f"<{(tag := random.choice(('div', 'body', 'p')))}>{inside}</{tag}>"
    return f'<html data-main="1">{inside}</html>'


def sample_pages(count: int = 600, seed: int = 7) -> list[str]:
    """``count`` labelled pages; every layout part occurs in turn."""
    random, pages = Random(seed), []
    for at in range(count):
        if at % 8 == 7:
            pages.append(_bare(random))
            continue
        around = [_menu(random, MENUS[at % len(MENUS)]), _extra(random, EXTRAS[at % len(EXTRAS)]),
                  _extra(random, random.choice(EXTRAS))]
        around.insert(random.randint(0, 3), _main(random, MAIN[at % len(MAIN)]))
        inside = "".join(around)
        if random.random() < 0.4:
            inside = f'<div class="{random.choice(("wrapper", "container", "page", "row"))}">{inside}</div>'
        pages.append(f"<html><body>{inside}</body></html>")
    return pages
