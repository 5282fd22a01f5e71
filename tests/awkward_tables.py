"""Small synthetic input tables that cover edge cases and malformed rows."""

import math
import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
HOUR = timedelta(hours=1)
START = datetime(2024, 2, 25, 5)

BUSY, STUCK, POLAR, ANCIENT = 1, 2, 3, -4
CHATTY, SINGLE, TINY, WEATHER_ONLY, OUTPUT_ONLY, SPELLINGS, PATCHY = range(5, 12)

# Synthetic timestamp strings, deliberately malformed or unusually formatted.
TIME_TEXTS = (
    "2024-03-10 02:30:00",
    "2024-03-10T03:30:00Z",
    "2024-03-10 04:30:00.000001+00:00",
    "  2024-03-10 07:00:00 +0000 UTC ",
    "2024-03-10 08:00:00 UTC",
    "2024-03-10 09:00:00Z UTC",
    "2024-03-10 09:00:00+09:30 UTC",
    "2024-03-10 09:00:00.123456 -0330",
    "2024-03-10 09:00:00-00:30",
    "2024-03-10 09:00:00+18:00",
    "2024-03-10 09:00:00+18:01",
    "2024-03-10 09:00:00+05:60",
    "2024-03-10 09:00:00+05",
    "2024-03-10 09:00:00 Z",
    "2024-03-10 09:00:00z",
    "2024-03-10 09:00:00.",
    "2024-03-10 09:00:00.1234567",
    "2024-03-10 09:00:00\n",
    "\t2024-03-10 09:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "2024-03-10 09:00",
    "2023-02-29 09:00:00",
    "2024-13-01 09:00:00",
    "２０２４-03-10 09:00:00",
    "1677-12-31 23:00:00",
    "1678-01-01 00:30:00.000001",
    "2261-12-31 22:30:00.000001",
    "2262-01-01 00:00:00",
    "1017",
    "",
    None,
)
CLASS_TEXTS = (
    "fog",
    "FOG",
    "mist ",
    "",
    None,
    "other",
    "(none)",
    "小雨",
    "ｆog",
    "\U0001f327",
    ' a,"b"\r\nc\\ ',
    "x" * 5000,
)
COMMON_CLASSES = ("sky is clear", "light rain", "few clouds", "haze")


class _FeedBuilder:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.weather: list[dict] = []
        self.output: list[dict] = []

    def _arrival(self, rows: list[dict]) -> int:
        """Return a unique reading ID, usually increasing but occasionally far out of order."""
        return (len(rows) + self.random.choice([0] * 30 + [-40, 300])) * 100_000 + len(
            rows
        )

    def add_weather(self, site_id: int, ts: datetime, **overrides: object) -> dict:
        rng = self.random
        clouds = rng.randint(0, 100)
        solar_factor = max(0.0, math.sin((ts.hour - 6) * math.pi / 12))
        dni = round(solar_factor * 8 * (100 - clouds))
        dhi = round(solar_factor * (60 + clouds))
        row = {
            "reading_id": self._arrival(self.weather),
            "site_id": site_id,
            "received_at": ts,
            "dt_iso": f"{ts - 10 * HOUR}+00:00",
            "lat": -35.123456789,
            "lon": 151.0,
            "temp_k": round(285 + 10 * solar_factor + rng.random(), 2),
            "dew_point": round(rng.uniform(275, 285), 2),
            "pressure": rng.randint(1000, 1030),
            "humidity": rng.randint(30, 100),
            "wind_speed": round(rng.uniform(0, 9), 1),
            "wind_deg": rng.randrange(0, 360, 10),
            "rain_1h": rng.choice([None, None, None, NAN, 0.4, 2.5]),
            "clouds_all": clouds,
            "dhi": dhi,
            "dni": dni,
            "ghi": round(dni * solar_factor) + dhi,
            "weather_description": rng.choice(COMMON_CLASSES),
        }
        self.weather.append(row | overrides)
        return row

    def add_output(self, site_id: int, ts: datetime | None, kwp: float | None) -> None:
        row = {
            "reading_id": self._arrival(self.output),
            "site_id": site_id,
            "received_at": START,
        }
        self.output.append(row | {"date_time": ts, "kwp": kwp})

    def add_hour(self, site_id: int, ts: datetime, **overrides: object) -> None:
        base_row = self.add_weather(
            site_id,
            ts,
            **{name: value for name, value in overrides.items() if name != "kwp"},
        )
        kwp = overrides.get(
            "kwp", round(base_row["ghi"] * self.random.uniform(0.0095, 0.0105), 3)
        )
        self.add_output(
            site_id,
            ts - self.random.choice([0, 0, 15]) * timedelta(milliseconds=1),
            kwp,
        )


def _feeds() -> _FeedBuilder:
    feeds = _FeedBuilder()
    overrides_by_hour = {
        3: {"kwp": None},
        30: {"kwp": NAN, "temp_k": INF},
        31: {"kwp": -INF, "dew_point": NAN},
        80: {"temp_k": -9999.0, "ghi": None},
        81: {"dni": 5, "dhi": -5},
        82: {"dni": -5, "dhi": 5, "clouds_all": 130},
        83: {"dni": None, "clouds_all": None, "lat": NAN},
        200: {"kwp": 55.5},
        201: {"kwp": -0.02, "ghi": -2},
        700: {"humidity": None, "weather_description": "only in validation"},
        742: {"kwp": None},
    } | {
        40 + 55 * i: {"weather_description": text} for i, text in enumerate(CLASS_TEXTS)
    }
    for i in [*range(400), *range(407, 750)]:
        feeds.add_hour(BUSY, START + i * HOUR, **overrides_by_hour.get(i, {}))
    for i in (400, 401, 404):
        feeds.add_weather(BUSY, START + i * HOUR)
    for i in (402, 405, 406):
        feeds.add_output(BUSY, START + i * HOUR, 1.0)
    for minutes in range(-30, 31, 3):
        feeds.add_hour(BUSY, START + 127 * HOUR + timedelta(minutes=minutes))
    feeds.add_output(BUSY, None, 2.0)
    for i in range(520):
        feeds.add_hour(
            STUCK,
            START + i * HOUR,
            lat=None,
            pressure=1013,
            wind_speed=None,
            kwp=0.1 if i < 500 else 0.7,
        )
        feeds.add_hour(
            ANCIENT,
            datetime(1969, 12, 20) + i * HOUR,
            lat=12.5,
            weather_description=None,
        )
    for i in range(60):
        feeds.add_hour(POLAR, datetime(2023, 12, 20) + i * HOUR, lat=78.0, kwp=0.0)
        feeds.add_hour(
            CHATTY,
            datetime(2023, 3, 21) + i * HOUR,
            weather_description=f"note {i % 31}",
        )
    for year, n_hours in (
        (2011, 190),
        (2012, 3),
        (2013, 1),
        (2015, 230),
        (2016, 10),
        (2017, 130),
    ):
        for i in range(n_hours):
            feeds.add_hour(PATCHY, datetime(year, 5, 1, 9) + i * HOUR)
    for i in range(6):
        feeds.add_weather(PATCHY, datetime(2012, 12, 31, 21) + i * HOUR)
    feeds.add_hour(SINGLE, START, lat=INF)
    for i in range(4):
        feeds.add_hour(TINY, START + (i + 4) * HOUR)
        feeds.add_weather(WEATHER_ONLY, START + i * HOUR)
        feeds.add_output(OUTPUT_ONLY, datetime(1969, 12, 31, 21, 30) + i * HOUR, None)
    for text in TIME_TEXTS:
        feeds.add_weather(SPELLINGS, START, dt_iso=text)
    for rows in (feeds.weather, feeds.output):
        rows += [*rows[::37], *[rows[130]] * 25]
        feeds.random.shuffle(rows)
    return feeds


def _sheet_files() -> list[dict]:
    header = "dt_iso,lat,lon,temp,rain_1h,clouds_all,Dhi,Dni,Ghi,weather_description"
    # Synthetic CSV sheets, deliberately malformed.
    numbers = (
        "1",
        " 2.5 ",
        "-.5",
        "+3.",
        "1e3",
        "1E-2",
        "1e999",
        "NaN",
        "Infinity",
        "0x10",
        "1f",
        "1 2",
        "",
        "٣",
        ".",
    )
    weather_lines = [
        f"2024-01-01 {i:02d}:00:00,-35,151,{cell},,10,1,2,3, fog "
        for i, cell in enumerate(numbers)
    ]
    pv_lines = [
        f"2024-01-01 {i + 9:02d}:30:00,{cell}" for i, cell in enumerate(numbers)
    ]
    reordered_lines = [
        "Ghi,dt_iso,Ghi,extra,lat,lon",
        "5,2024-01-01T00:00:00Z,6,x,1,2",
        "7,junk,8,y,1,2",
        "9,2024-01-02 00:00:00,,,,",
    ]
    sheets = [
        (
            1,
            "wx",
            "a",
            "\r\n".join(
                [
                    "",
                    header,
                    *weather_lines,
                    "",
                    "too,few",
                    header,
                    f"{weather_lines[0]},more",
                    "end\r",
                ]
            ),
        ),
        (1, "pv", "a", "\n".join(["when,how much", *pv_lines, "lonely", ",", " "])),
        (1, "pv", "b", "\n".join(["t,v", *(f"{text},7" for text in TIME_TEXTS)])),
        (1, "wx", "a", "\n".join([header, *weather_lines[::-1]])),
        (2, "wx", "a", "\n".join(reordered_lines)),
        (2, "pv", "a", "datetime,kwp\n45107.25,1\n2024-01-01 10:00:00,2"),
        (2, "pv", "b", "kwp\n1\n2"),
        (2, "pv", "c", ",x,y\n2024-01-01 10:00:00,2024-01-01 10:00:00,3"),
        (
            3,
            "wx",
            "a",
            "DT_ISO,Update TIME,lat\nno,2024-01-01 00:00:00,2024-01-01 00:00:00",
        ),
        (3, "wx", "b", "dt_iso, lat,lon\n"),
        (3, "xx", "a", "time,b\n2024-01-01 00:00:00,1"),
        (3, "pv", "a", None),
        (3, "wx", "c", ""),
        (3, "xx", "c", "\n\r\n"),
    ]
    columns = ("site_id", "feed", "sheet_name", "csv_text")
    return [
        {"file_id": 10 + i} | dict(zip(columns, sheet))
        for i, sheet in enumerate(sheets)
    ]


def _forecasts() -> list[dict]:
    rng = random.Random(11)

    def make_preds(length: int) -> list[float]:
        return [rng.uniform(-0.5, 8) for _ in range(length)]

    forecasts = [
        (BUSY, "alpha", 0, START + (100 + 3 * i) * HOUR, make_preds(24))
        for i in range(150)
    ]
    forecasts += [
        (BUSY, name, i % 2, START + (100 + 6 * i) * HOUR, make_preds(24))
        for i in range(20)
        for name in ("Alpha", "β")
    ]
    forecasts += [
        (BUSY, "alpha", 1, START + 100 * HOUR, None),
        (BUSY, "alpha", 1, START + 106 * HOUR, [1.0, None, NAN, INF, 2.0]),
        (BUSY, "alpha", 1, START + 390 * HOUR, make_preds(48)),
        (BUSY, "alpha", 1, START + 60 * HOUR, []),
        (BUSY, "alpha", 2, START + 0.5 * HOUR, make_preds(24)),
        (BUSY, "", -1, START, make_preds(40)),
        (STUCK, "alpha", 0, START + 200 * HOUR, make_preds(24)),
        (STUCK, "alpha", 1, START + 505 * HOUR, make_preds(24)),
        (PATCHY, "alpha", 0, datetime(2014, 1, 1), None),
        (PATCHY, "alpha", 0, datetime(2015, 5, 2), make_preds(24)),
        (PATCHY, "alpha", 1, datetime(2017, 5, 2), make_preds(24)),
        (404, "alpha", 0, START, make_preds(24)),
    ]
    columns = ("site_id", "model_name", "fold", "first_hour", "y_pred")
    return [
        {"forecast_id": i} | dict(zip(columns, forecast))
        for i, forecast in enumerate(forecasts)
    ]


def _model_tables() -> dict[str, list[dict]]:
    rng = random.Random(13)
    fold_keys = [
        (BUSY, "train_val", 0),
        *((BUSY, "cv", fold) for fold in range(5)),
        (BUSY, "CV", 0),
        (BUSY, "", 0),
    ]
    fold_keys += [
        (STUCK, "train_val", 7),
        (STUCK, "cv", 1),
        (ANCIENT, "train_val", 0),
        (ANCIENT, "cv", 0),
    ]
    fold_keys += [
        (PATCHY, "train_val", 0),
        (404, "train_val", 0),
        (BUSY, "cv", 3),
        (POLAR, "train_val", 0),
    ]
    models = [
        {
            "model_id": i,
            "site_id": site_id,
            "split_mode": mode,
            "fold": fold,
            "saved_at": START,
        }
        | {"keep_best": (True, None, False)[i % 3]}
        for i, (site_id, mode, fold) in enumerate(fold_keys)
    ]
    default_scalers = {
        "kwp": ("standard", 2.0, 2.5, None, None),
        "ghi": ("minmax", None, None, 0.0, 900.0),
        "humidity": ("minmax", None, None, NAN, 100.0),
        "temp_k": ("robust", 290.0, 5.0, None, None),
        "pressure": ("minmax", None, None, 1013.0, 1013.0),
        "snow": ("standard", 0.0, 1.0, None, None),
    }
    scaler_overrides = {
        2: {"kwp": ("standard", NAN, 1.0, None, None)},
        8: {"kwp": ("minmax", None, None, 0.1, 0.1)},
    }
    scaler_columns = (
        "scaling_mode",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
    )
    scalers = [
        {"model_id": model_id, "feature": feature} | dict(zip(scaler_columns, scaler))
        for model_id in [*range(len(fold_keys) - 1), 99]
        for feature, scaler in (
            default_scalers | scaler_overrides.get(model_id, {})
        ).items()
    ]
    terms = [(step, "kwp", 47 + step) for step in range(1, 24)] + [
        (step, "bias", 0) for step in range(1, 24, 2)
    ]
    terms += [
        (1, "ghi", 0),
        (2, "humidity", 40),
        (3, "temp_k", 71),
        (4, "snow", 71),
        (5, "kwp", 72),
        (6, "kwp", -1),
    ]
    terms += [(0, "kwp", 71), (25, "kwp", 71), (2, "bias", 99)]
    weights = [
        (model_id, *term, rng.uniform(-1, 1))
        for model_id in [0, 1, 2, *range(4, 11), 12, 13, 14, 99]
        for term in terms
    ]
    weights += [(0, 7, "dni", 70, NAN), (0, 8, "dni", 70, INF), (11, 1, "snow", 1, 1.0)]
    losses = ([3, 1, 1, 2], [NAN, INF, None], [1, 2, 3], [-INF, 5, 4, NAN], [2])
    epoch_log = [
        {
            "model_id": model_id,
            "epoch_no": i,
            "train_loss": (1 / i, INF)[i == 3],
            "val_rmse": 1.0,
            "val_mase": NAN,
        }
        | {"val_loss": loss and float(loss)}
        for model_id in [*range(10), 99]
        for i, loss in enumerate(losses[model_id % len(losses)], 1)
    ]
    return {
        "saved_models": models,
        "saved_scalers": scalers,
        "model_weights": [
            dict(zip(("model_id", "step", "channel", "hist_row", "weight"), row))
            for row in weights
        ],
        "epoch_log": [*epoch_log[::-1], *epoch_log[::3]],
    }


def _experiments() -> list[dict]:
    defaults = {
        "split_mode": "train_val",
        "train_ratio": 0.8,
        "val_ratio": 0.2,
        "n_splits": 4,
        "val_size": None,
    }
    defaults |= {
        "history_hours": 72,
        "horizon_hours": 24,
        "stride": 1,
        "batch_size": 64,
        "scaling_mode": None,
    }
    int32_max = 2**31 - 1
    overrides = [
        {},
        {"train_ratio": 0.05, "val_ratio": 0.95, "stride": 5, "n_splits": None},
        {
            "history_hours": 1,
            "horizon_hours": 1,
            "batch_size": 1,
            "scaling_mode": "minmax",
        },
        {
            "history_hours": int32_max,
            "horizon_hours": int32_max,
            "stride": int32_max,
            "batch_size": int32_max,
        },
        {"split_mode": "cv", "train_ratio": None},
        {"split_mode": "cv", "n_splits": int32_max},
        {"split_mode": "cv", "n_splits": int32_max, "val_size": 110, "stride": 7},
        {"split_mode": "cv", "n_splits": 1},
        {"split_mode": "cv", "val_size": 0},
        {"split_mode": "CV"},
        {"split_mode": None},
        {"train_ratio": NAN},
        {"train_ratio": 1.0, "val_ratio": 0.0},
        {"stride": 0},
        {"batch_size": None},
        {"scaling_mode": ""},
    ]
    return [
        {"experiment_id": i} | defaults | override
        for i, override in enumerate(overrides)
    ]


def _preparations() -> list[dict]:
    def make_row(
        site_id: int, mode: str, fold: int, vocabulary: list | None, *scalers: tuple
    ) -> dict:
        scaler_rows = [
            dict(zip(("feature", "centre", "span"), scaler)) for scaler in scalers
        ] or None
        return {
            "site_id": site_id,
            "split_mode": mode,
            "fold": fold,
            "vocabulary": vocabulary,
            "scalers": scaler_rows,
        }

    target = ("kwp", 2.0, 3.0)
    edge_cases = [
        ("ghi", NAN, 1.0),
        ("ghi", 0.0, 500.0),
        ("dni", 100.0, 300.0),
        ("rain_1h", 0.0, 0.0),
        ("KWP", 9.0, 9.0),
    ]
    return [
        make_row(
            BUSY,
            "train_val",
            0,
            ["other", None, "few clouds", "never seen", "other", ""],
            *edge_cases,
            target,
        ),
        make_row(BUSY, "train_val", 1, [], target),
        make_row(BUSY, "cv", 0, None),
        make_row(BUSY, "cv", 1, ["light rain"], ("kwp", 2.0, 0.0), ("dni", None, 2.0)),
        make_row(BUSY, "cv", 2, ["light rain"], ("kwp", INF, 1.0), target),
        make_row(BUSY, "CV", 3, [], target),
        make_row(
            STUCK,
            "train_val",
            0,
            ["light rain", "sky is clear", "few clouds"],
            target,
            ("dni", 0.0, 800.0),
        ),
        make_row(404, "train_val", 0, [], target),
    ]


def _conv_networks() -> list[dict]:
    rng = random.Random(11)
    channels = ["kwp", "weather_other", "dni", "weather_light rain", None, "unknown"]

    def make_weights(count: int) -> list[float]:
        return [rng.uniform(-0.5, 0.7) for _ in range(count)]

    def make_network(
        run_id: int, mode: str, fold: int, widths: list[int], **overrides: object
    ) -> dict:
        blocks = [
            {
                "w1": make_weights(9 * n_in),
                "b1": make_weights(3),
                "w2": make_weights(9 * n_out),
                "b2": make_weights(n_out),
            }
            | {"skip": make_weights(n_in * n_out) if n_in != n_out else []}
            for n_in, n_out in zip([len(channels), *widths], widths)
        ]
        blocks[0] |= overrides
        head = {"head_w": make_weights(24 * widths[-1]), "head_b": make_weights(24)}
        return {
            "run_id": run_id,
            "split_mode": mode,
            "fold": fold,
            "channels": channels,
            "blocks": blocks,
        } | head

    return [
        make_network(1, "train_val", 0, [4, 4, 2, 2, 5, 5]),
        make_network(1, "cv", 0, [6]),
        make_network(1, "cv", 1, [6, 2]),
        make_network(1, "cv", 3, [6]),
        make_network(2, "train_val", 0, [4], b1=[0.0, NAN, 0.0]),
        make_network(2, "cv", 0, [4], skip=[]),
        make_network(2, "cv", 1, [4], w2=None),
    ]


def _user_models() -> list[dict]:
    uploads = [(None, b"x"), (["kwp"], None), (["kwp"], b"deliberately not a model")]
    fold_key = {"site_id": BUSY, "split_mode": "train_val", "fold": 0}
    return [
        fold_key | {"user_model_id": i, "channels": names, "onnx": blob}
        for i, (names, blob) in enumerate(uploads)
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    feeds = _feeds()
    return _model_tables() | {
        "weather_readings": feeds.weather,
        "pv_readings": feeds.output,
        "sheet_files": _sheet_files(),
        "forecasts": _forecasts(),
        "experiments": _experiments(),
        "saved_preparations": _preparations(),
        "conv_networks": _conv_networks(),
        "user_models": _user_models(),
    }
