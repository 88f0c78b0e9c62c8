"""Small hand-made raw tables covering edge cases the generated tables rarely hold.

All rows are made up for the tests. The cut-off for them is 2024-06-30 12:00:00.
"""

from __future__ import annotations

import datetime as dt

from freguesia.sources.schemas import RAW_SCHEMAS

EDGE_AS_OF = "2024-06-30 12:00:00"


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def edge_tables() -> dict[str, list[tuple]]:
    signup = ts("2024-01-01 00:00:00")
    customers = [
        (i, f"Cliente {i}", None if i == 5 else f"c{i}@exemplo.test", "Recife", "PE", signup, True) for i in range(1, 8)
    ] + [(None, "Sem Id", "x@exemplo.test", "Natal", "RN", signup, True)]
    orders = [
        (1, 1, "entregue", 100.0, ts("2024-06-29 12:00:00")),
        (2, 1, "entregue", 50.0, ts("2024-05-01 00:00:00")),
        (3, 2, "entregue", 200.0, ts("2024-05-30 13:00:00")),
        (4, 3, "entregue", 30.0, ts("2024-05-30 12:00:00")),
        (5, 4, "entregue", 80.0, ts("2024-01-02 12:00:00")),
        (6, 4, "cancelado", 20.0, ts("2024-06-25 12:00:00")),
        (7, 5, "entregue", 500.0, ts("2024-06-20 12:00:00")),
        (8, 7, None, 10.0, ts("2024-06-01 12:00:00")),
        (9, 7, "devolvido", None, ts("2024-03-01 12:00:00")),
        (10, 99, "entregue", None, ts("2024-04-01 12:00:00")),
        (None, 1, "entregue", 999.0, ts("2024-06-30 00:00:00")),
        (11, None, "entregue", 999.0, ts("2024-06-30 00:00:00")),
    ]
    items = [
        (1, 1, 1, 2, 10.0, 20.0),
        (2, 1, 2, 1, 5.0, 5.0),
        (3, 2, 1, 3, 10.0, 30.0),
        (4, 3, None, 1, 7.0, 7.0),
        (5, 6, 3, 2, 10.0, 20.0),
        (None, 4, 1, 9, 10.0, 90.0),
        (6, None, 1, 9, 10.0, 90.0),
        (7, 777, 1, 9, 10.0, 90.0),
    ]
    products = [(1, "Caneca", "Casa", 10.0), (2, "Lapis", "Papelaria", 5.0), (3, "Bola", "Esporte", 10.0)]
    return {"raw_customers": customers, "raw_orders": orders, "raw_order_items": items, "raw_products": products}


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
