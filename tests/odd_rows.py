"""Small edge-case test tables. All data, including the malformed values, is synthetic."""

import math
import random
from datetime import datetime

from limnostar.schemas import LOCATION_COLUMNS, VALUE_COLUMNS

LARGE_INT = 2**40
ANALYTES = [
    "Plomo",
    "Plomo",
    "Plomo",
    "PLOMO",
    "Arsénico",
    "Arse\u0301nico",
    " Zinc",
    "",
    None,
]
UNITS = ["mg/L", "mg/L", "µg/L", None]
SAMPLE_TYPES = ["metales_totales"] * 4 + [
    "metales_disueltos",
    "otros",
    VALUE_COLUMNS[-1],
]
RESULTS = [
    0.0,
    -0.0,
    -1.5,
    0.005,
    0.005,
    0.25,
    1.0,
    7.5,
    7.5,
    1e6,
    1e-9,
    math.nan,
    None,
]
TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2020, 1, 1),
    datetime(2021, 9, 5),
    datetime(2021, 9, 5, 0, 30, 0, 123456),
    None,
]
NUMBER_CELLS = ["<0,005", "12 mg/L", "0", "-3,5", "7.5", ".5", "2E3", "1 000"]
NUMBER_CELLS += ["1e-05", "1.234,5", "ND", "9" * 400]
EMPTY_CELLS = [None, None, "", "-", " \u2003"]
DATE_CELLS = [
    "5/9/2021",
    "2020-01-01",
    "31-12-2019 23:59:59",
    "20210905",
    "31/02/2021",
    "-",
    None,
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    points = _points(rng)
    return {
        "puntos": points,
        "campanas": _campaigns(rng),
        "mediciones": _generate_measurements(rng, points),
        "lecturas": _generate_export_rows(rng, points),
        "predicciones": _generate_predictions(rng),
        "registros_csv": [
            {"registro_id": 9, "archivo": "a.csv", "texto": "1,2,3,4,5"},
            {"registro_id": 1, "archivo": "a.csv", "texto": ""},
            {
                "registro_id": 4,
                "archivo": "a.csv",
                "texto": '\ufeff"CUC",AÑO,,"a, ""b""",cuc ,',
            },
            {"registro_id": 5, "archivo": "b.csv", "texto": " "},
        ],
    }


def _points(rng):
    points = [
        {
            "point_id": LARGE_INT + 3 * index,
            "punto_muestreo": rng.choice(["P1", "P1", "P1", "p1", "P2", None]),
            "tipo_punto": rng.choice(
                ["Río", "Río", " Río ", "Río\t", "Laguna", "", "  ", None]
            ),
            "txubigeo": rng.choice(["Norte", "Sur", None]),
            "txzona": rng.choice([18, 18, None]),
            "coord_norte": rng.choice(
                [0.0, 30.0, 60.0, 110.0, 500.0, -40.0, math.nan, None]
            ),
            "coord_este": rng.choice(
                [0.0, 0.0, 40.0, 80.0, 80.5, 900.0, math.nan, None]
            ),
        }
        for index in range(40)
    ]
    points[0].update(coord_norte=0.0, coord_este=0.0)
    return points + [
        {**points[0], "point_id": 2},
        {**points[5], "point_id": 2 * LARGE_INT},
    ]


def _campaigns(rng):
    campaigns = [
        {
            "campaign_id": campaign_id,
            "cuc": campaign_id,
            "coordinacion": rng.choice(["Minas", None]),
            "fechaini": rng.choice(TIMESTAMPS),
            "fechafin": rng.choice(TIMESTAMPS),
            "anho": rng.choice([2018, 2019, 2020, 2021, None]),
            "mes_num": rng.choice([1, 1, 1, 9, None]),
        }
        for campaign_id in [*(f"C{index}" for index in range(14)), "c0", "unused", None]
    ]
    campaigns[0].update(anho=2020, mes_num=1)
    return campaigns


def _generate_measurements(rng, points):
    point_ids = [point["point_id"] for point in points[:-1]] + [LARGE_INT] * 20 + [404]
    campaign_ids = [f"C{index}" for index in range(14)] + ["C0"] * 8 + ["missing", None]
    records = [
        {
            "campaign_id": rng.choice(campaign_ids),
            "point_id": rng.choice(point_ids),
            "fecha_pto": rng.choice(TIMESTAMPS),
            "hora_pto": rng.choice(["09:30", None]),
            "parametro": rng.choice(ANALYTES),
            "signo_parametro": rng.choice(["=", "=", "<", None]),
            "unidad_medida_parametro": rng.choice(UNITS),
            "tipo_muestra": rng.choice(SAMPLE_TYPES),
            "resultado": rng.choice([*RESULTS, round(rng.lognormvariate(0, 2), 3)]),
        }
        for _ in range(2000)
    ]
    records += rng.choices(records, k=300)
    ids = rng.sample(range(LARGE_INT, LARGE_INT + 10_000), len(records))
    return [
        {"measurement_id": row_id, **record} for row_id, record in zip(ids, records)
    ]


def _generate_export_rows(rng, points):
    def to_raw_cell(value):
        is_missing = value is None or value != value
        return rng.choice(EMPTY_CELLS if is_missing else [str(value), f"\xa0{value}\t"])

    rows = []
    for row_id in rng.sample(range(LARGE_INT, LARGE_INT + 10_000), 1200):
        point = rng.choice([points[0], rng.choice(points), rng.choice(points)])
        row = {name: to_raw_cell(point[name]) for name in LOCATION_COLUMNS}
        row.update({name: rng.choice(EMPTY_CELLS) for name in VALUE_COLUMNS})
        populated_columns = rng.choices(
            [*VALUE_COLUMNS, *SAMPLE_TYPES], k=rng.choice([0, 1, 1, 1, 3])
        )
        row.update({name: rng.choice(NUMBER_CELLS) for name in populated_columns})
        row.update(
            fila=row_id,
            cuc=rng.choice(["C0", "C0", " C0\n", "C1", "new", "NEW", "-", None]),
            expediente=rng.choice(["E1", "E1", "--", None]),
            fechaini=rng.choice(DATE_CELLS),
            anho=rng.choice(["2021", "2021.0", "2021,5", "9" * 20, "año", None]),
            mes=rng.choice(["Setiembre", "SEPTIEMBRE", " abríl", "Abr", "4", None]),
            txzona=rng.choice([row["txzona"]] * 6 + ["17S", "18,5"]),
            fecha_pto=rng.choice(DATE_CELLS),
            hora_pto=rng.choice(["09:30 ", "-"]),
            parametro=rng.choice(ANALYTES),
            signo_parametro=rng.choice(["=", "<", None]),
            unidad_medida_parametro=rng.choice(UNITS),
        )
        rows.append(row)
    return rows


def _generate_predictions(rng):
    rows = []
    for index in range(400):
        run_tag = rng.choice(["ordinary", "ordinary", "no positives", "finds none"])
        p_high = rng.choice(
            [0.0, 1.0, 0.5, 0.07, 0.29, 0.57, 1e-20, math.nextafter(0.07, 1)]
        )
        rows.append(
            {
                "prediction_id": LARGE_INT + index,
                "modelo": rng.choice(["MLPC", "RandomForest"]),
                "run_tag": run_tag,
                "tipo_punto": rng.choice(["Río", "Laguna"]),
                "anho": 2020.0,
                "label": float(run_tag != "no positives" and rng.random() < 0.3),
                "prediction": float(run_tag != "finds none" and p_high > 0.5),
                "probability": [1 - p_high, p_high],
            }
        )
    return rows
