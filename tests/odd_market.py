"""A small synthetic market dataset covering the edge cases the jobs must handle.

All names, prices, error messages and malformed documents are fictional.
"""

import json
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import numpy as np

from barloom.sources.inputs import BAR_VALUES, PRICES
from tests.support import weekdays, write_market

NAN, INF = float("nan"), float("inf")
DAYS = weekdays(300, last=date(2025, 1, 3))
EDGE_CASE_SYMBOLS = [
    'Q"T,X.NS',
    " PAD.NS",
    "twin1.ns",
    "A/B:C%20+É.NS",
    "TWO\nLINES.NS",
    "_UNDER.NS",
    "",
]
LONG_LIST_NAME = "ÍNDICE " * 40

LISTS = {
    "BROAD / CAFÉ & TEA": [
        *[
            "HOT.NS",
            None,
            "NOBARS.NS",
            "HOLES.NS",
            "HOT.NS",
            "YOUNG.NS",
            "TWIN1.NS",
            "TWIN2.NS",
        ],
        *[
            "CLONE.NS",
            "FLAT.NS",
            "STALE.NS",
            "ONEBAR.NS",
            "NULLS.NS",
            "GONE.NS",
            "CREEP.NS",
        ],
        *[
            "LATE.NS",
            "RAGGED.NS",
            "BADDATE.NS",
            "NOADJ.NS",
            "HEADER.NS",
            "HTML.NS",
            *EDGE_CASE_SYMBOLS,
        ],
    ],
    "007": [
        "CREEP.NS",
        "TWIN2.NS",
        "TWIN3.NS",
        "FLAT.NS",
        "HOT.NS",
        "SAW.NS",
        "SLIDE.NS",
        "BOOM.NS",
    ],
    "": ["ONEBAR.NS"],
    LONG_LIST_NAME: ["FLAT.NS", "NULLS.NS"],
    "ONLY NULLS": [None, None],
    "NO HISTORY": ["NOBARS.NS"],
}


def write_edge_case_market(folder: Path) -> str:
    """Write the six raw tables with shuffled rows and some duplicates, and return their directory."""
    rng = np.random.default_rng(7)
    bars_by_symbol = {
        symbol: _make_bars(closes, rng) for symbol, closes in _make_closes(rng).items()
    }
    fetch_log, fetched_bars = _make_downloads(bars_by_symbol, rng)
    entries = [(name, symbol) for name, symbols in LISTS.items() for symbol in symbols]
    list_rows = [
        {"entry_id": 3 * n - 900, "list_name": a, "symbol": b}
        for n, (a, b) in enumerate(entries)
    ]
    return write_market(
        folder,
        daily_bars=_shuffle_with_duplicates(_make_deliveries(bars_by_symbol, rng), rng),
        symbol_lists=rng.permutation(list_rows),
        index_payloads=_shuffle_with_duplicates(_make_payloads(), rng),
        fetch_log=_shuffle_with_duplicates(fetch_log, rng),
        fetched_bars=_shuffle_with_duplicates(fetched_bars, rng),
        bar_files=_files(bars_by_symbol),
    )


def _shuffle_with_duplicates(rows: list[dict], rng: np.random.Generator) -> np.ndarray:
    return rng.permutation(rows + rows[::5] + rows[:1] * 20)


def _make_closes(rng: np.random.Generator) -> dict[str, dict[date, float | None]]:
    steps = np.arange(len(DAYS))

    def sample_returns(volatility: float = 0.018) -> np.ndarray:
        return rng.normal(0.0007, volatility, len(DAYS))

    def make_prices(returns: np.ndarray, day_slice: slice = slice(None)) -> dict:
        prices = (100 * np.cumprod(1 + returns)).astype(np.float32).tolist()
        return dict(list(zip(DAYS, prices))[day_slice])

    shared_returns = sample_returns()
    stale_returns = sample_returns()
    stale_returns[170:] = 0
    series = {
        f"TWIN{n}.NS": make_prices(shared_returns + sample_returns(0.003))
        for n in range(1, 5)
    }
    series |= {
        symbol: make_prices(sample_returns(), slice(-140, None))
        for symbol in EDGE_CASE_SYMBOLS
    }
    series |= {
        "CLONE.NS": series["TWIN1.NS"],
        "HOT.NS": make_prices(sample_returns()),
        "LATE.NS": make_prices(sample_returns(0.004)),
        "HOLES.NS": {
            day: close
            for day, close in make_prices(sample_returns()).items()
            if day.month != 3 and day.day != 9
        },
        "YOUNG.NS": make_prices(sample_returns(), slice(-45, None)),
        "GONE.NS": make_prices(sample_returns(), slice(90)),
        "ONEBAR.NS": make_prices(sample_returns(), slice(250, 251)),
        "STALE.NS": make_prices(stale_returns),
        "CREEP.NS": make_prices(sample_returns(0.0003)),
        "SLIDE.NS": make_prices(-sample_returns(0.0003)),
        "BOOM.NS": make_prices(0.01 + sample_returns(0.001)),
        "SAW.NS": dict(
            zip(DAYS, 100 + steps / 64 + np.where((steps + 2) % 20 == 3, 4, 0))
        ),
        "FLAT.NS": dict.fromkeys(DAYS, 0.1),
        "NULLS.NS": dict.fromkeys(DAYS[200:230]),
    }
    invalid_prices = [None, NAN, INF, -INF, 0.0, 0.0, -3.0]
    series["HOLES.NS"] |= dict(zip(DAYS[100:107], invalid_prices)) | {
        DAYS[185]: 0.0,
        DAYS[-5]: NAN,
    }
    return series


def _make_bars(
    closes: dict[date, float | None], rng: np.random.Generator
) -> list[dict]:
    bars = []
    for day, close in closes.items():
        bar = {
            "bar_date": day,
            **dict.fromkeys(PRICES, close),
            "volume": int(rng.integers(2**33)),
        }
        if close and close > 1 and day < DAYS[120]:
            bar["adjclose"] = close * 0.875
        if rng.random() < 0.03:
            bar |= rng.choice(
                [
                    {"volume": None},
                    {"volume": -5},
                    {"open_price": NAN},
                    {"high_price": 0.0},
                ]
            )
        bars.append(bar)
    return bars


def _make_deliveries(
    bars_by_symbol: dict[str, list[dict]], rng: np.random.Generator
) -> list[dict]:
    """Build `daily_bars` rows with shuffled IDs, so the highest `bar_id` is not always the last loaded."""
    rows = []
    for symbol, bars in bars_by_symbol.items():
        has_revisions = symbol in ("HOT.NS", "LATE.NS")
        for bar in bars:
            for version in range(rng.integers(1, 6) if has_revisions else 1):
                delay = (
                    int(rng.choice([0, 0, 0, 0, 0, -1, 1, 3, 200]))
                    if has_revisions
                    else 0
                )
                loaded_at = datetime.combine(
                    bar["bar_date"] + timedelta(delay), time(23 - version, 59, 59)
                )
                rows.append(bar | {"symbol": symbol, "loaded_at": loaded_at})
                if version > 1:
                    rows[-1]["close_price"] = (
                        NAN if rng.random() < 0.02 else bar["close_price"] + version / 8
                    )
    rows += [rows[0] | {"symbol": None}, rows[1] | {"bar_date": None}]
    rows += [{"loaded_at": datetime(2025, 3, 30, 2, 30)}]
    return [
        row | {"bar_id": 1000 * int(n) - 5000}
        for row, n in zip(rows, rng.permutation(len(rows)))
    ]


def _make_downloads(
    bars_by_symbol: dict[str, list[dict]], rng: np.random.Generator
) -> tuple[list, list]:
    recent = slice(-135, None)
    full = slice(None)
    empty = slice(0)
    attempts = [
        ("TWIN1.NS", 180, "ok", recent),
        ("TWIN1.NS", 180, "ok", slice(-100, None)),
        ("TWIN1.NS", 180, "failed", recent),
        ("TWIN1.NS", 180, "ok", empty),
        ("TWIN2.NS", 180, None, recent),
        ("TWIN2.NS", 180, "OK", recent),
        ("TWIN3.NS", 1825, "ok", full),
        ("TWIN3.NS", 1825, "failed", empty),
        ("TWIN4.NS", 180, "ok", recent),
        ("HOLES.NS", 1825, "ok", full),
        ("HOLES.NS", 180, "ok", recent),
        ("GONE.NS", 180, "ok", full),
        ("SAW.NS", 180, "ok", slice(-131, -3)),
        ("CLONE.NS", 180, "ok", slice(-131, -3)),
        ("NOBARS.NS", 180, "ok", recent),
        ("UNLOGGED.NS", 180, "ok", recent),
        *[
            (symbol, days, "ok", recent)
            for symbol in EDGE_CASE_SYMBOLS
            for days in (1825, 180)
        ],
    ]
    fetch_log, fetched_bars, row_ids = [], [], count()
    for fetch_id, (symbol, lookback_days, outcome, bar_slice) in enumerate(attempts):
        fetched_at = datetime(2024, 12, 31, 18) + timedelta(minutes=fetch_id)
        if symbol != "UNLOGGED.NS":
            attempt = {
                "fetch_id": fetch_id,
                "symbol": symbol,
                "fetched_at": fetched_at,
                "outcome": outcome,
            }
            error = 'made-up "error",\nover two lines' if outcome == "failed" else None
            fetch_log.append(
                attempt | {"lookback_days": lookback_days, "error_text": error}
            )
        bars = bars_by_symbol.get(symbol, bars_by_symbol["HOT.NS"])[bar_slice]
        restated = [
            bar | {"adjclose": 1e-7 / 3, "low_price": INF} for bar in bars[20::40]
        ]
        for bar in bars + restated + [bar | {"bar_date": None} for bar in bars[:1]]:
            delay = timedelta(
                microseconds=int(rng.choice([-1, 0, 5, 3_600_000_000, 3_600_000_001]))
            )
            ids = {"row_id": next(row_ids), "fetch_id": fetch_id}
            fetched_bars.append(
                bar | ids | {"ticker": "ECHO", "landed_at": fetched_at + delay}
            )
    return fetch_log, fetched_bars


def _make_payloads() -> list[dict]:
    def make_response(*symbols: str | None) -> str:
        records = [
            {"profile": {"symbol": "NESTED"}, "last": [1, {}], "symbol": s}
            for s in symbols
        ]
        return json.dumps({"title": None, "data": records}, indent=1)

    broad_index = "BROAD / CAFÉ & TEA"
    payloads = [
        (broad_index, 100, make_response(broad_index, "HOT", "LATE", "CREEP", "TWIN1")),
        (broad_index, 150, make_response("HOT", broad_index, "TWIN1", "TWIN1", None)),
        (broad_index, 150, make_response("CREEP", "TWIN1")),
        (broad_index, 220, make_response("HOT", "LATE")),
        (broad_index, 180, make_response("CREEP", "LATE", " PAD")),
        (broad_index, 230, make_response("HOT")[:-9]),
        (
            broad_index,
            260,
            make_response(
                "SAW",
                broad_index,
                None,
                "HOT",
                "TWIN1",
                "YOUNG",
                "GONE",
                "CREEP",
                'Q"T,X',
                "SAW",
            ),
        ),
        (broad_index, 270, make_response("HOT") + " trailing"),
        (broad_index, 270, make_response("HOT") + "," + make_response("HOT")),
        (
            "EMPTIED",
            100,
            '{"data": [{"symbol": "CREEP"}, {}, {"symbol": "A\\u0026B"}]}',
        ),
        ("EMPTIED", 200, make_response("EMPTIED")),
        ("", 100, make_response("", "TWO\nLINES", "NOBARS")),
    ]
    invalid = [
        None,
        "",
        " \t\r\n",
        "<html>later</html>",
        "null",
        "[]",
        f"[{make_response('HOT')}]",
        "{}",
    ]
    invalid += [
        '{"data": []}',
        '{"data": "[{}]"}',
        '{"data": {"symbol": "A"}}',
        "{'data': [{}]}",
    ]
    invalid += ['{"data": [{"symbol": "A"}, 1]}', '{"data": [{"symbol": "A"}, null]}']
    payloads += [("NEVER USABLE", 280, text) for text in invalid]
    return [
        {"payload_id": 7 * n, "index_name": name, "json_text": text}
        | {"fetched_at": datetime.combine(DAYS[day], time(23, 30))}
        for n, (name, day, text) in enumerate(payloads)
    ]


def _files(bars_by_symbol: dict[str, list[dict]]) -> list[dict]:
    default_header = "date,open,high,low,close,adjclose,volume,ticker"

    def make_csv(
        symbol: str,
        header: str = default_header,
        newest_first: bool = True,
        end: str = "\n",
    ) -> str:
        bars = bars_by_symbol[symbol][:: -1 if newest_first else 1]
        rows = [
            [bar[name] for name in ("bar_date", *BAR_VALUES)] + ["X"] for bar in bars
        ]
        return end.join([header, *(",".join(map(str, row)) for row in rows), ""])

    ragged_lines = [
        "",
        " \t",
        "volume , ticker,\tdate,adjclose ,Close,close",
        "120.0,X,2024-12-02,1.5,9,2.5",
        "-7.9,X, 2024-12-03 ,1e2,9,nan,extra",
        "",
        "9007199254740993,X,2024-12-04,1d,9,inf",
        "1e3,X,2024-12-05,null,9,.5",
        "5,X,,3,9,3",
        "1e30,X,2024-12-02,,9,+4.",
        "6,X,2024-12-30",
        "7",
    ]
    file_contents = {
        f"{symbol}.csv": make_csv(symbol)
        for symbol in [*EDGE_CASE_SYMBOLS, "SLIDE.NS", "YOUNG.NS"]
    }
    file_contents |= {
        "HOT.NS.csv": make_csv("HOT.NS", end="\r\n"),
        "HOLES.NS.csv": make_csv("HOLES.NS", " , ".join(default_header.split(","))),
        "FLAT.NS.csv": make_csv("FLAT.NS"),
        "GONE.NS.csv": make_csv("GONE.NS"),
        "TWIN1.NS.csv": make_csv(
            "TWIN1.NS", default_header.removeprefix("date"), newest_first=False
        ),
        "TWIN2.NS.csv.tmp": make_csv("TWIN2.NS"),
        "HOT.NS": "date\nnot a date",
        "RAGGED.NS.csv": "\n".join(ragged_lines),
        "BADDATE.NS.csv": make_csv("HOT.NS") + "2023-02-29,1,1,1,1,1,1,X",
        "SHORTDATE.NS.csv": make_csv("HOT.NS") + "2024-1-5,1,1,1,1,1,1,X",
        "NOADJ.NS.csv": "date,close\n2024-12-30,1\n2024-10-01,2",
        "HEADER.NS.csv": "open,close\r\n\r\n",
        "HTML.NS.csv": "<html>\n<body>later</body>\n</html>",
        "NULLS.NS.csv": None,
        "ONEBAR.NS.csv": "",
    }
    return [
        {"file_name": name, "modified_at": datetime(2025, 1, 1), "csv_text": content}
        for name, content in file_contents.items()
    ]
