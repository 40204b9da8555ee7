"""Per-page record readers for the HTML layouts.

Each reader takes one page body and returns the page's raw records as tuples,
or ``None`` when the page is unreadable (truncated or not HTML at all).
They run inside ``mapInPandas`` tasks, one capture at a time, so their work is
bounded by the size of a single page; everything that spans pages (latest
capture, heading carry-forward, dedup, joins) happens in Spark.
"""

from __future__ import annotations

from placeflow.functions.html import Element, parse_html


def _text_or_none(el: Element | None) -> str | None:
    return None if el is None else el.text()


def _first_link(el: Element) -> str | None:
    a = el.find("a")
    return None if a is None else a.get("href")


def table_rows(body: str, table_class: str | None = None, first_table: bool = False,
               within_class: str | None = None, row_class: str | None = None) -> list[tuple]:
    """Rows ``(row_class, cells, links)`` of the page's tables, in document order.

    Only rows with at least one ``<td>`` count.  ``table_class`` limits the
    tables to those carrying all the given classes and ``first_table`` to the
    first of them; ``within_class`` keeps tables inside an element with those
    classes; ``row_class`` keeps rows whose class attribute equals it.
    """
    doc, complete = parse_html(body)
    if doc is None or not complete:
        return None
    return _table_rows(doc, table_class, first_table, within_class, row_class)


def _table_rows(doc: Element, table_class: str | None, first_table: bool,
                within_class: str | None, row_class: str | None) -> list[tuple]:
    scopes = doc.find_all(cls=within_class) if within_class else [doc]
    tables: list[Element] = []
    seen: set[int] = set()
    for scope in scopes:
        for t in scope.find_all("table", cls=table_class):
            if id(t) not in seen:
                seen.add(id(t))
                tables.append(t)
    if first_table:
        tables = tables[:1]
    out = []
    for t in tables:
        for tr in t.find_all("tr"):
            tds = tr.kids("td")
            # A table inside a cell is one of the tables too; its rows come once, where they stand.
            if not tds or id(tr) in seen:
                continue
            seen.add(id(tr))
            cls = tr.get("class")
            if row_class is not None and cls != row_class:
                continue
            out.append((cls, [td.text() for td in tds], [_first_link(td) for td in tds]))
    return out


def hotel_cards(body: str) -> list[tuple]:
    """Cards ``(name, address, phone, data_link, data_location, address_link)``.

    ``address`` is the whole address element's text, ``address_link`` that of its link.
    """
    doc, complete = parse_html(body, lambda el: "hotel-list-item" in el.classes())
    if doc is None or not complete:
        return None
    out = []
    for card in doc.find_all(cls="hotel-list-item"):
        mapdata = card.find(cls="hotelemapdata")
        address = card.find(cls="hotel-list-addess")
        out.append(
            (
                _text_or_none(card.find(cls="hotel-list-name")),
                _text_or_none(address),
                _text_or_none(card.find(cls="hotel-list-number")),
                None if mapdata is None else mapdata.get("data-link"),
                None if mapdata is None else mapdata.get("data-location"),
                None if address is None else _text_or_none(address.find("a")),
            )
        )
    return out


def _enclosing_item(el: Element, list_class: str) -> Element | None:
    """The nearest ``li`` around ``el`` whose parent list has ``list_class``."""
    node = el.parent
    while node is not None:
        if node.tag == "li" and node.parent is not None and list_class in node.parent.classes():
            return node
        node = node.parent
    return None


def _enclosing_item_label(el: Element, list_class: str) -> str | None:
    """Text of the first link of that item."""
    item = _enclosing_item(el, list_class)
    return None if item is None else _text_or_none(item.find("a"))


def _state_label(el: Element) -> str | None:
    """Text of the first link of the ``li`` that holds the enclosing place list."""
    node = el.parent
    while node is not None:
        if node.tag == "ul" and "placeList" in node.classes():
            item = node.parent
            while item is not None and item.tag != "li":
                item = item.parent
            return None if item is None else _text_or_none(item.find("a"))
        node = node.parent
    return None


def store_tree(body: str) -> list[tuple]:
    """Store links ``(state, zone, name, city, fragments, lat, lng)``: every link inside a store list's item."""
    doc, complete = parse_html(body, lambda el: "storeList" in el.classes())
    if doc is None or not complete:
        return None
    return [
        (
            _state_label(link),
            _enclosing_item_label(link, "placeList"),
            _text_or_none(link.find("h6")),
            _text_or_none(link.find("b")),
            link.direct_texts(),
            link.get("data-lat"),
            link.get("data-lng"),
        )
        for link in doc.find_all("a")
        if _enclosing_item(link, "storeList") is not None
    ]


def select_options(body: str, select_id: str) -> list[tuple]:
    """Options ``(value, label)`` of the drop-down with id ``select_id``, in order."""
    doc, complete = parse_html(body, lambda el: el.tag == "select")
    if doc is None or not complete:
        return None
    sel = doc.find("select", id=select_id)
    if sel is None:
        return []
    return [(o.get("value"), o.text()) for o in sel.find_all("option")]


# Column classes of store blocks; a block's class depends on how many share its line.
STORE_BLOCKS = frozenset({"col", "col_2", "col_3", "col_4", "col_5", "col_6"})


def _is_store_block(el: Element) -> bool:
    return el.tag == "div" and not STORE_BLOCKS.isdisjoint(el.classes())


def section_nodes(body: str) -> list[tuple]:
    """Headings and store blocks ``(kind, heading, name, address, tel)`` in document order."""
    doc, complete = parse_html(body, _is_store_block)
    if doc is None or not complete:
        return None
    out = []
    for el in doc.iter():
        if "division_header" in el.classes():
            out.append(("heading", el.text(), None, None, None))
        elif _is_store_block(el):
            tel = None
            for a in el.find_all("a"):
                href = a.get("href")
                if href is not None and href.startswith("tel:"):
                    tel = href
                    break
            out.append(
                ("block", None, _text_or_none(el.find(cls="store_header")), _text_or_none(el.find(cls="store_address")), tel)
            )
    return out


def gas_page(body: str) -> list[tuple]:
    """Station rows ``(page_phone, page_email, cells, links)`` of the first bordered table."""
    doc, complete = parse_html(body)
    if doc is None or not complete:
        return None
    phone = None
    icon = doc.find("i", cls="fa-phone")
    if icon is not None and icon.parent is not None:
        sibs = icon.parent.kids("a")
        phone = sibs[0].text() if sibs else None
    email = None
    footer = doc.find("footer")
    if footer is not None:
        email = _text_or_none(footer.find("a"))
    rows = _table_rows(doc, "table-bordered table-striped", True, None, None)
    return [(phone, email, cells, links) for _, cells, links in rows]
