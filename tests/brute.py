"""Plain-Python versions of the jobs, written straight from their rules.

They load the tables with pandas, parse pages with the standard library's
HTML parser and JSON with ``json``, and loop row by row.  They are slow and
only meant for the small test tables; the tests compare them with the Spark
jobs.
"""

from __future__ import annotations

import bisect
import datetime as dt
import html
import json
import re
from html.parser import HTMLParser

import pandas as pd

UNSET = object()


def load(tables: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/{name}.parquet")


# Pages -----------------------------------------------------------------------


class _Tables(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.tables = []  # (class, rows); rows are lists of cell texts
        self.cell = None
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append((dict(attrs).get("class"), []))
            self.row = None
        elif tag == "tr" and self.tables:
            self.row = []
            self.tables[-1][1].append(self.row)
            self.cell = None
        elif tag in ("td", "th") and self.row is not None:
            self._close_cell()
            if tag == "td":
                self.cell = []
                self.row.append(self.cell)

    def _close_cell(self):
        self.cell = None

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_cell()
            self.row = None
        elif tag == "table":
            self._close_cell()
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def handle_entityref(self, name):
        if self.cell is not None:
            self.cell.append(html.unescape(f"&{name};"))

    def handle_charref(self, name):
        if self.cell is not None:
            self.cell.append(html.unescape(f"&#{name};"))


def _clean(parts) -> str:
    return "".join(parts).strip()


def page_tables(page_html: str):
    p = _Tables()
    p.feed(page_html)
    p.close()
    return [(cls, [[_clean(c) for c in row] for row in rows]) for cls, rows in p.tables]


def page_table_rows(tables: str) -> list[tuple]:
    out = []
    for source in ("holiday_pages", "listing_pages", "holdings_pages"):
        for r in load(tables, source).itertuples():
            for t_no, (cls, rows) in enumerate(page_tables(r.html)):
                for r_no, cells in enumerate(rows):
                    out.append((source, r.page_id, t_no, cls, r_no, tuple(cells)))
    return out


_MD = re.compile(r"([0-9]{1,2})月([0-9]{1,2})日")
LAST_SESSION = "農曆春節前最後交易日"


def holiday_schedule(tables: str) -> list[tuple]:
    pages = load(tables, "holiday_pages").sort_values(["year", "fetched_at", "page_id"])
    latest = pages.groupby("year").tail(1)
    out = []
    for p in latest.itertuples():
        filled = ""
        by_date = {}
        flagged = None
        for _, rows in page_tables(p.html):
            for cells in rows:
                if len(cells) < 2:
                    continue
                if cells[1]:
                    filled = cells[1]
                m = _MD.search(cells[0])
                if not m:
                    continue
                try:
                    d = dt.date(int(p.year), int(m.group(1)), int(m.group(2)))
                except ValueError:
                    continue
                by_date[d] = filled
                if flagged is None and LAST_SESSION in filled:
                    flagged = d
        for d, name in by_date.items():
            out.append((int(p.year), d, name, d == flagged))
    return out


def calendar(tables: str) -> dict:
    sched = holiday_schedule(tables)
    listed = {d: (name, flag) for _, d, name, flag in sched}
    out = {}
    for year in sorted({y for y, *_ in sched}):
        n = 0
        d = dt.date(year, 1, 1)
        while d.year == year:
            if d in listed:
                name, flag = listed[d]
                is_open = ("國曆新年開始交易日" in name or "農曆春節後開始交易日" in name) or flag
            else:
                name = ""
                is_open = d.weekday() < 5
            if is_open:
                n += 1
            out[d] = (n if is_open else -1, name)
            d += dt.timedelta(days=1)
    return out


def find_trading_days(cal: dict, anchors, days: int, include: bool, direction: str) -> list[tuple]:
    opens = sorted(d for d, (dos, _) in cal.items() if dos != -1)
    past = direction in ("forward", "past")
    out = []
    for a in anchors:
        if days <= 0:
            continue
        anchor_open = a in cal and cal[a][0] != -1
        if past:
            i = bisect.bisect_right(opens, a) - 1
            if anchor_open and not include:
                i -= 1
            found = [opens[j] for j in range(i, max(i - days, -1), -1) if j >= 0]
        else:
            i = bisect.bisect_left(opens, a)
            if anchor_open and not include:
                i += 1
            found = opens[i:i + days]
        for n, d in enumerate(found, 1):
            out.append((a, n, d, cal[d][0]))
    return out


def top_holdings(tables: str) -> list[tuple]:
    out = []
    for p in load(tables, "holdings_pages").itertuples():
        for cls, rows in page_tables(p.html):
            if cls and "cm-table__table" in cls.split():
                for r_no, cells in enumerate(rows):
                    if 1 <= r_no <= 10 and cells:
                        out.append((p.page_id, r_no, cells[0]))
                break
    return out


def listing_section(tables: str) -> list[tuple]:
    out = []
    for p in load(tables, "listing_pages").itertuples():
        mode = re.search(r"[?&]mode=([0-9]+)", p.url)
        marker = {"2": "上市認購(售)權證", "4": "特別股"}.get(mode.group(1) if mode else None)
        for cls, rows in page_tables(p.html):
            if cls and "h4" in cls.split():
                c0 = [r[0] if r else "" for r in rows]
                end = next((i for i in range(2, len(rows)) if marker and marker in c0[i]), None)
                if end is not None:
                    start = 2
                    for i in range(2, end + 1):
                        if "股票" in c0[i]:
                            start = i + 1
                    for i in range(start, end):
                        out.append((p.page_id, i, tuple(rows[i])))
                break
    return out


def security_master(tables: str) -> tuple[list, list]:
    tops = {code for _, _, code in top_holdings(tables)}
    good, bad = [], []
    for page_id, r_no, cells in listing_section(tables):
        tokens = cells[0].split() if cells else []
        if len(cells) < 5:
            bad.append((page_id, r_no, cells[0] if cells else None, "cell_count"))
        elif len(tokens) < 2:
            bad.append((page_id, r_no, cells[0], "tokens"))
        else:
            good.append((tokens[0], tokens[1], cells[3], cells[4], tokens[0] in tops))
    return good, bad


# Numbers ---------------------------------------------------------------------


def safe_number(text) -> float:
    if text is None:
        return 0.0
    s = str(text).replace(",", "").replace("-", "0")
    if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", s):
        return 0.0
    return float(s)


def int_text(text):
    if text is None:
        return None
    s = str(text).replace(",", "")
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def roc_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([0-9]+)\s*/\s*([0-9]+)\s*/\s*([0-9]+)\s*", str(text))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)) + 1911, int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


# History ---------------------------------------------------------------------


def history_elements(tables: str):
    """(seq, stock, month, position, cells or None, reason) for every landed element."""
    payloads = load(tables, "history_payloads").drop_duplicates("seq")
    for p in payloads.sort_values("seq").itertuples():
        try:
            body = json.loads(p.body)
        except ValueError:
            yield (p.seq, p.stock_code, p.month, None, None, "bad_json")
            continue
        data = body.get("data") if isinstance(body, dict) else None
        if not data:
            continue
        for pos, cells in enumerate(data):
            if not isinstance(cells, list) or len(cells) != 9:
                reason = "cell_count"
            elif roc_date(cells[0]) is None:
                reason = "bad_date"
            elif int_text(cells[1]) is None or int_text(cells[8]) is None:
                reason = "bad_integer"
            else:
                reason = None
            yield (p.seq, p.stock_code, p.month, pos, cells, reason)


def history_candidates(tables: str) -> list[dict]:
    out = []
    for seq, stock, _, pos, c, reason in history_elements(tables):
        if reason is not None:
            continue
        change = safe_number(c[7])
        out.append(dict(
            stock_code=stock, date=roc_date(c[0]), time="00:00:00", volume=int_text(c[1]),
            turnover=safe_number(c[2]), open=safe_number(c[3]), high=safe_number(c[4]), low=safe_number(c[5]),
            close=safe_number(c[6]), change=change, trade_count=int_text(c[8]),
            change_signed=-change if str(c[7]).startswith("-") else change, seq=seq, position=pos,
        ))
    return out


RECORD = ("stock_code", "date", "time", "volume", "turnover", "open", "high", "low", "close", "change", "trade_count")


def drop_unchanged(rows: list[dict], order) -> list[dict]:
    last = {}
    out = []
    for r in sorted(rows, key=order):
        rec = tuple(r[c] for c in RECORD)
        if last.get(r["stock_code"], UNSET) != rec:
            out.append(r)
        last[r["stock_code"]] = rec
    return out


def history_upsert(tables: str) -> dict:
    best = {}
    for r in history_candidates(tables):
        k = (r["stock_code"], r["date"])
        if k not in best or (r["seq"], r["position"]) > (best[k]["seq"], best[k]["position"]):
            best[k] = r
    return best


# Quotes ----------------------------------------------------------------------


def quote_rows(tables: str):
    """(landed row, snapshot dict or None, reject reason or None) per distinct seq."""
    payloads = load(tables, "quote_payloads").drop_duplicates("seq").sort_values("seq")
    for p in payloads.itertuples():
        try:
            body = json.loads(p.body)
        except ValueError:
            yield p, None, "bad_json"
            continue
        arr = body.get("msgArray") if isinstance(body, dict) else None
        if not isinstance(arr, list) or not arr or not isinstance(arr[0], dict):
            yield p, None, "empty"
            continue
        q = {k: ("0" if v is None else v) for k, v in arr[0].items()}
        tv = str(q.get("tv", "0")).replace("-", "0")
        if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", tv):
            yield p, None, "bad_volume"
            continue
        z, y = safe_number(q.get("z", "0")), safe_number(q.get("y", "0"))
        snap = dict(
            seq=p.seq, stock_code=p.stock_code, fetched_at=p.fetched_at, date=p.fetched_at.date(),
            time=q.get("t", "00:00:00"), volume=int(tv), turnover=0.0, open=safe_number(q.get("o", "0")),
            high=safe_number(q.get("h", "0")), low=safe_number(q.get("l", "0")), close=y,
            change=(z - y) if z != 0 else 0.0, trade_count=int(safe_number(q.get("v", "0"))), last_price=z,
        )
        yield p, snap, None


def live_ingest(tables: str) -> list[dict]:
    cal = calendar(tables)
    watched = set(load(tables, "watchlist").stock_code)
    snaps = [
        s for _, s, reason in quote_rows(tables)
        if reason is None and s["stock_code"] in watched and s["date"] in cal and cal[s["date"]][0] != -1
    ]
    return drop_unchanged(snaps, order=lambda r: r["seq"])


# Bars ------------------------------------------------------------------------


def bars_by_stock(tables: str) -> dict:
    b = load(tables, "ta_bars").drop_duplicates(["stock_code", "date"]).sort_values(["stock_code", "date"])
    return {code: g.reset_index(drop=True) for code, g in b.groupby("stock_code")}


def candle_classes(g: pd.DataFrame, o="open", h="high", lo="low", c="close") -> list[int]:
    out = []
    prev = None
    for r in g.itertuples(index=False):
        r = r._asdict()

        def gt(a, b):
            return a is not None and b is not None and not pd.isna(a) and not pd.isna(b) and a > b

        def lt(a, b):
            return gt(b, a)

        if prev is None or pd.isna(prev[o]):
            cls = 99
        elif gt(r[lo], prev[h]):
            cls = 3
        elif lt(r[h], prev[lo]):
            cls = -3
        elif all(gt(r[k], prev[k]) for k in (o, h, lo, c)):
            cls = 2
        elif all(lt(r[k], prev[k]) for k in (o, h, lo, c)):
            cls = -2
        elif gt(r[c], prev[c]):
            cls = 1
        elif lt(r[c], prev[c]):
            cls = -1
        elif not pd.isna(r[c]) and not pd.isna(prev[c]) and r[c] == prev[c]:
            cls = 0
        else:
            cls = 99
        out.append(cls)
        prev = r
    return out


def volume_rank(g: pd.DataFrame, i: int, n: int) -> int:
    window = g.iloc[max(0, i - n + 1): i + 1]
    v = g.volume.iloc[i]
    return 1 + int((window.volume.iloc[:-1] > v).sum())


def volume_class(rank, n: int, is_open: bool, th) -> int:
    if not is_open:
        return 99
    vh, h, lo, vl = th if th is not None else (None, None, None, None)

    def ok(x):
        return rank is not None and x is not None and not pd.isna(x)

    if ok(vh) and rank <= n * vh:
        return 2
    if ok(h) and rank <= n * h:
        return 1
    if ok(vl) and rank >= n - n * vl:
        return -2
    if ok(lo) and rank >= n - n * lo:
        return -1
    return 0


def thresholds(tables: str, n: int):
    t = load(tables, "volume_thresholds")
    row = t[t.compare_with == n]
    if row.empty:
        return None
    r = row.iloc[0]
    return (r.very_high, r.high, r.low, r.very_low)


def gap_hit(a, b, pct, compare) -> bool:
    import numpy as np

    if a is None or b is None or pd.isna(a) or pd.isna(b):
        return False
    a, b = float(np.float32(a)), float(np.float32(b))
    if b == 0:
        return False
    gap = (a - b) / abs(b) * 100
    return gap >= pct if compare == "above" else gap <= -pct


def calendar_ma(g: pd.DataFrame, n: int, col: str = "close") -> list:
    out = []
    dates = list(g.date)
    closes = [None if pd.isna(x) else round(float(x), 2) for x in g[col]]
    for i, d in enumerate(dates):
        lo = bisect.bisect_right(dates, d - dt.timedelta(days=n))
        vals = [closes[j] for j in range(lo, i + 1) if closes[j] is not None]
        out.append(sum(vals) / len(vals) if vals else None)
    return out
