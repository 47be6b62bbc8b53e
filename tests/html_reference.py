"""A plain-Python reading of the stored page layouts, used to check the Spark extraction."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser


class Tree(HTMLParser):
    """A tiny element tree: (tag, attrs, children) with text strings as leaves."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ("root", {}, [])
        self.stack = [self.root]
        self.closed = set()

    def handle_starttag(self, tag, attrs):
        node = (tag, dict(attrs), [])
        self.stack[-1][2].append(node)
        if tag not in ("meta", "link", "br", "hr", "img", "input"):
            self.stack.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                self.closed.add(id(self.stack[i]))
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1][2].append(data)


def parse(html: str) -> Tree:
    t = Tree()
    t.feed(html)
    return t


def find(node, pred):
    out = []
    if isinstance(node, tuple):
        if pred(node):
            out.append(node)
        for c in node[2]:
            out.extend(find(c, pred))
    return out


def text(node) -> str:
    if isinstance(node, str):
        return node
    return "".join(text(c) for c in node[2])


def children(node, tag):
    return [c for c in node[2] if isinstance(c, tuple) and c[0] == tag]


def _int(s):
    s = s.replace("℃", "").replace("/", "").strip()
    return int(s) if re.fullmatch(r"-?\d+", s) else None


def history_rows(html: str):
    t = parse(html)
    tables = find(t.root, lambda n: n[0] == "table" and n[1].get("class") == "b")
    if not tables:
        return []
    out = []
    for tr in children(tables[0], "tr")[1:]:
        tds = [c for c in children(tr, "td") if id(c) in t.closed]
        if len(tds) < 4:
            continue
        m = re.fullmatch(r"\s*(\d{4})年(\d{1,2})月(\d{1,2})日\s*", text(children(tds[0], "a")[0]) if children(tds[0], "a") else "")
        if not m:
            continue
        try:
            day = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            continue
        parts = text(tds[1]).split("/", 1)
        a = parts[0].strip()
        b = parts[1].strip() if len(parts) > 1 else None
        cond = a if b is None or a == b else f"{a}转{b}"
        temps = text(tds[2]).split("/")
        out.append((day, cond, _int(temps[1]) if len(temps) > 1 else None, _int(temps[0])))
    return out


def forecast_rows(html: str, kind: str):
    t = parse(html)
    lid = "7d" if kind == "d7" else "15d"
    box = find(t.root, lambda n: n[1].get("id") == lid)
    if not box:
        return []
    items = [li for li in find(box[0], lambda n: n[0] == "li") if id(li) in t.closed]
    out = []
    if kind == "d7":
        for lead, li in enumerate(items[1:7], start=1):
            ps = [p for p in children(li, "p") if id(p) in t.closed]
            if len(ps) < 2:
                continue
            cond = text(ps[0]).strip()
            spans, its = children(ps[1], "span"), children(ps[1], "i")
            hi = _int(text(spans[0])) if spans else None
            lo = _int(text(its[0])) if its else None
            if cond and hi is not None and lo is not None:
                out.append((lead, cond, lo, hi))
    else:
        for k, li in enumerate(items[:8]):
            spans = [s for s in children(li, "span") if id(s) in t.closed]
            if len(spans) < 3:
                continue
            cond = text(spans[1]).strip()
            ems = children(spans[2], "em")
            hi = _int(text(ems[0])) if ems else None
            own = "".join(c for c in spans[2][2] if isinstance(c, str))
            lo = _int(own)
            if cond and hi is not None and lo is not None:
                out.append((k + 7, cond, lo, hi))
    return out
