"""Made-up web pages with known main text, for training the block labeller."""

from __future__ import annotations

import random

#: Starts each block of main text on a training page.
MARK = "\ue000"

MENU = "home news about contact login register search shop products support help careers archive next previous top".split()
NOTICES = ["we use cookies to improve your visit accept", "subscribe to our newsletter", "sign up for free updates", "your browser is out of date", "please log in to read on"]
ADVERTS = ["buy now and save", "sponsored offer", "best deals of the week", "free trial order today"]
TAILS = ["© all rights reserved", "copyright terms of use privacy policy", "imprint contact legal notice"]

CONTENT = ["article", "main", 'div class="{}"', 'section class="{}"', 'div id="{}"', "article", "article"]
CONTENT_NAMES = ["content", "post-content", "entry-content", "article-body", "story", "main-content", "post", "text"]
SIDES = {
    "nav": ["nav", 'div class="menu"', 'ul class="navigation"', 'div id="navbar"', 'div class="breadcrumb"'],
    "head": ["header", 'div class="header"', 'div id="masthead"', 'div class="banner"'],
    "side": ["aside", 'div class="sidebar"', 'div class="related"', 'section class="widget"', 'div class="share social"'],
    "ad": ['div class="ad"', 'div class="advert"', 'div class="sponsored promo"', 'aside class="ads"'],
    "note": ['div class="cookie-notice"', 'div class="notice"', 'div class="alert popup"', 'div class="newsletter"'],
    "form": ["form", 'form class="search"', 'form class="signup"'],
    "talk": ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="discussion replies"'],
    "foot": ["footer", 'div class="footer"', 'div id="footer"'],
}


class PageMaker:
    """Draws pages of many layouts from one seeded source of chance."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        parts = ["an", "ter", "ion", "le", "mo", "sch", "que", "da", "ri", "é", "ung", "os", "th", "be", "ka", "í"]
        self.words = ["".join(self.rng.choices(parts, k=self.rng.randint(1, 4))) for _ in range(900)]

    def prose(self, most: int = 60) -> str:
        rng = self.rng
        words = rng.choices(self.words, k=min(most, rng.choice([1, 2, 3, rng.randint(4, 12), rng.randint(8, 60)])))
        text = " ".join(w + rng.choice(["", "", "", "", ",", "."]) for w in words) + rng.choice([".", ".", ".", ""])
        return text.capitalize()

    @staticmethod
    def wrap(opening: str, inside: str) -> str:
        return f"<{opening}>{inside}</{opening.split()[0]}>"

    def links(self) -> str:
        rng = self.rng
        items = [f'<a href="/{w}">{w}</a>' for w in rng.choices(MENU + self.words, k=rng.randint(3, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.8 else " | ".join(items)

    def article(self) -> str:
        rng, blocks = self.rng, []
        if rng.random() < 0.9:
            blocks.append(f"<h1>{MARK}{self.prose(14)}</h1>")
        for _ in range(rng.choice([0, 1, 2, rng.randint(3, 14), rng.randint(3, 30)])):
            text = MARK + self.prose()
            kind = rng.random()
            if kind < 0.75:
                blocks.append(rng.choice(["<p>{}</p>", "<p><b>{}<br>", "<p>{}", "<p>{}</p>"]).format(text))
            elif kind < 0.83:
                blocks.append(f"<h{rng.randint(2, 4)}>{text}</h2>")
            elif kind < 0.9:
                blocks.append(f"<ul><li>{text}</li><li>{MARK}{self.prose(12)}</li></ul>")
            elif kind < 0.95:
                blocks.append(f"<blockquote>{text}</blockquote>")
            else:
                blocks.append(f"<table><tr><td>{text}</td><td>{MARK}{self.prose(5)}</td></tr></table>")
            if rng.random() < 0.04:
                blocks.append(self.part("ad"))
        return self.wrap(rng.choice(CONTENT).format(rng.choice(CONTENT_NAMES)), "".join(blocks))

    def part(self, kind: str) -> str:
        rng = self.rng
        if kind == "nav":
            inside = self.links()
        elif kind == "talk":
            inside = "".join(f'<div class="comment"><b>{rng.choice(self.words)}</b><p>{self.prose()}</p><a href="#">reply</a></div>' for _ in range(rng.randint(1, 5)))
        elif kind == "form":
            inside = f"<label>{self.prose(4)}</label><input name=q><button>{rng.choice(MENU)}</button>"
        else:
            said = {"note": NOTICES, "ad": ADVERTS, "foot": TAILS}.get(kind, MENU)
            inside = rng.choice([rng.choice(said), self.prose(), f"<p>{self.prose()}</p>", f"<h3>{self.prose(5)}</h3>" + self.links(), f"{rng.choice(said)} {self.prose(20)}"])
        return self.wrap(rng.choice(SIDES[kind]), inside)

    def page(self) -> str:
        rng = self.rng
        maybe = lambda kind, chance: self.part(kind) if rng.random() < chance else ""
        before = [maybe("head", 0.4), maybe("nav", 0.8), maybe("note", 0.25), maybe("ad", 0.5), maybe("side", 0.2), maybe("form", 0.15)]
        after = [maybe("side", 0.35), maybe("ad", 0.2), maybe("talk", 0.35), maybe("form", 0.15), maybe("note", 0.1), maybe("foot", 0.85)]
        html = f"<html><head><title>{self.prose(10)}</title></head><body>{''.join(before)}{self.article()}{''.join(after)}</body></html>"
        return html if rng.random() < 0.9 else html[:int(len(html) * rng.uniform(0.5, 1))]
