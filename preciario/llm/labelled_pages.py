"""Small web pages, made up for training, whose elements say what they are.

``part="content"`` marks the article, ``part="aside"`` what doesn't belong to
it; both hold for everything inside, up to another mark. Elements without a
mark frame the page. A ``span`` marks text that stands directly in the body.
The pages combine the usual names of such elements.
"""

from __future__ import annotations

from itertools import cycle

PROSE = "<p>Here a longer paragraph tells, in full sentences, what happened and why it matters to readers.</p>"
SHORT = "<p>One more line.</p>"
LINKS = '<ul><li><a href="/a">First</a></li><li><a href="/b">Second place</a></li></ul>'
# What an article may hold besides paragraphs; the names of these elements say nothing about their part.
VARIETY = (
    "<h2>A part</h2><blockquote><p>One more line.</p></blockquote><div><p>And another one, which is a little longer than that.</p></div>"
    "<ul><li>A first point of the list.</li><li>Another</li><li>Three</li></ul><ol><li>One</li><li>Two</li></ol>"
    '<ul><li><a href="/c">Source</a></li><li><a href="/d">Second source</a></li></ul>'
    "<table><tr><th>No.</th><th>Name</th></tr><tr><td>12</td><td>Cell</td></tr></table><h3>Smaller part</h3>"
    "<figure><figcaption>What one sees</figcaption></figure><dl><dt>Term</dt><dd>Meaning</dd></dl><pre>1 2 3</pre>"
)
FORM = '<form part="aside"><label>Name</label><input><select><option>One</option></select><button>Send</button></form>'

# Elements around an article, by tag and by the words in their class or id.
ASIDE_TAGS = ["nav", "footer", "header", "aside", "form", "menu", "dialog"]
ASIDE_NAMES = """
nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager header masthead banner topbar toolbar logo
footer bottom copyright legal imprint disclaimer sidebar aside widget rail related recommended recommendations more trending
popular teaser share social follow cookie cookies consent gdpr privacy notice alert warning message popup modal overlay dialog
newsletter subscribe subscription signup login register search form contact ad ads advert adverts advertisement advertising sponsor
sponsored promo promotion comment comments commentlist respond reply replies discussion disqus feedback reviews tags author byline print
skip hidden
""".split()
# Ids that even a section inside an article has for its readers' comments only.
COMMENT_IDS = "comments commentlist respond reply replies discussion disqus".split()
CONTENT_TAGS = ["article", "main", "article", "section", "div"]
CONTENT_NAMES = "article content main entry post story text body page document prose".split()

# Pages whose article stands directly in the body, its lines parted by breaks, as old pages have it.
LOOSE = [
    f'<html><body>{before}{title}<span part="content">{text}</span><hr>{more}<span part="aside"><a href="/a">First</a> | <a href="/b">Second place</a></span></body></html>'
    for before in ("", '<span part="aside"><a href="/">Home</a></span><hr>')
    for title in ("", '<h1 part="content">The title</h1>', '<center part="content"><h2>The title</h2></center>')
    for text in ("One more line.", "Here a longer text tells, in full sentences, what happened.<br><br>It goes on<br>for several lines.")
    for more in ("", '<span part="content">One more line.</span><hr>', '<p part="content">Here a paragraph goes on with what the text above began to tell.</p>')
]


def labelled_pages() -> list[str]:
    """One page for each name and tag of what surrounds an article, in turn before, behind and inside it."""
    pages, tags, names = [], cycle(CONTENT_TAGS), cycle(CONTENT_NAMES)
    inner = cycle([VARIETY, PROSE + LINKS, PROSE, SHORT, LINKS, "Some words of its own. " + SHORT, "<div><h3>Title</h3>" + PROSE * 2 + "</div>"])
    asides = [f'<{tag} part="aside">{next(inner)}</{tag}>' for tag in ASIDE_TAGS * 4]
    asides += [f'<{tag} class="{name}" part="aside">{next(inner)}</{tag}>' for name in ASIDE_NAMES for tag in ("div", "section")]
    for i, aside in enumerate(asides):
        tag, name = next(tags), next(names)
        named = f' class="{name}"' if tag in ("div", "section") or i % 3 == 0 else ""
        title = "<header><h1>The title</h1></header>" if i % 9 == 0 else "<h1>The title</h1>"
        within = (aside if i % 3 == 2 else "") + (FORM if i % 5 == 0 else "") + ('<div class="ad" part="aside">Buy this.</div>' if i % 2 else "")
        article = f'<{tag}{named} part="content">{title}{PROSE * (1 + i % 3)}{VARIETY}{SHORT}{within}{PROSE}</{tag}>'
        if i % 4 == 1:  # an article without an element of its own
            article = ("<h1>The title</h1>" + PROSE * 12).replace("<p>", '<p part="content">').replace("<h1>", '<h1 part="content">') + aside
        usual = f'<nav part="aside">{LINKS}</nav>', f'<footer part="aside">{SHORT}</footer>'
        if i % 3:
            usual = f'<header part="aside"><h1>Name of the site</h1>{next(inner)}{usual[0]}</header>', usual[1]
        around = [aside if i % 3 == 0 else "", article, aside if i % 3 == 1 else "", FORM if i % 7 == 0 else ""]
        body = usual[0] + "".join(around) + usual[1]
        pages.append(f"<html><body>{'<div id=wrapper>' + body + '</div>' if i % 4 == 0 else body}</body></html>")
    for name in COMMENT_IDS:
        pages += [f'<html><body><article part="content"><h1>The title</h1>{PROSE * 2}<section id="{name}" part="aside"><h2>A part</h2>{text}</section></article></body></html>' for text in (PROSE, SHORT, LINKS)]
    return pages + LOOSE
