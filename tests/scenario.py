"""A two-day feed scenario built in memory: invented stations, readings and
communes covering the odd cases (unknown, zero and null commune codes, a retired
station, a 404 feed, unpaired GBFS entries).  All rows are made up for the tests."""

import datetime as dt

from dockflow import schemas

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
RUN1, RUN2 = dt.datetime(2024, 3, 1, 8, 0), dt.datetime(2024, 3, 2, 8, 0)

FEEDS = ["paris", "nantes", "toulouse", "montpellier_status", "montpellier_information", "communes"]


def fetches(day2_toulouse_status=404):
    rows = []
    for i, feed in enumerate(FEEDS):
        rows.append((1 + i, feed, D1, RUN1, 0, RUN1 + dt.timedelta(seconds=10 + i), 200))
        status = day2_toulouse_status if feed == "toulouse" else 200
        rows.append((11 + i, feed, D2, RUN2, 0, RUN2 + dt.timedelta(seconds=10 + i), status))
    return rows


def paris(fetch_id, day):
    # code, name, status, commune code, docks/bikes on day 1 and day 2 (None = absent)
    stations = [
        ("101", "Alpha", "OUI", "75056", (10, 5), (8, 7)),
        ("102", "Beta", "NON", "94080", (4, 0), (3, 1)),
        ("103", "Gamma", "OUI", "93048", (6, 6), (2, 10)),
        ("104", "Delta", "OUI", "99999", (1, 1), (1, 1)),
        ("105", "Epsilon", "OUI", "0", (1, 1), (1, 1)),
        ("106", "Zeta", "OUI", None, (1, 1), (1, 1)),
        ("107", "Eta", "OUI", "75056", (9, 3), None),
    ]
    out = []
    for code, name, status, commune, r1, r2 in stations:
        r = r1 if day == D1 else r2
        if r is None:
            continue
        out.append((fetch_id, code, name, "Commune", commune, {"lon": 2.25, "lat": 48.5}, status, 30,
                    r[0], r[1], r[1], 0, f"{day.isoformat()}T07:30:00+01:00"))
    return out


def stands(fetch_id, contract, day):
    if contract == "nantes":
        rows = [("007", "007-QUAI", "OPEN", (5, 10) if day == D1 else (6, 9)),
                ("8", "GARE", "CLOSED", (0, 0) if day == D1 else (None, None))]
    else:
        rows = [("7", "07 - SAINT-LUC", "WORKS", (12, 2))] if day == D1 else []
    return [(fetch_id, contract, n, name, "1 rue", {"lon": -1.5, "lat": 47.25}, status, 20, r[0], r[1],
             f"{day.isoformat()}T07:00:00+01:00") for n, name, status, r in rows]


def gbfs_status(fetch_id, day):
    epoch = int(dt.datetime(day.year, day.month, day.day, 7).timestamp())
    readings = {"001": ("1", (7, 4), (5, 7)), "002": ("2", (2, 2), (2, 2)), "003": ("1", (3, 3), (3, 3))}
    return [(fetch_id, sid, flag, (r1 if day == D1 else r2)[0], (r1 if day == D1 else r2)[1], epoch)
            for sid, (flag, r1, r2) in readings.items()]


def gbfs_information(fetch_id):
    return [(fetch_id, "001", "Theta", 3.875, 43.625, 10), (fetch_id, "002", "Iota", 3.875, 43.5, 12),
            (fetch_id, "004", "Kappa", 3.75, 43.5, 8)]


def communes(fetch_id):
    return [(fetch_id, "75056", "Paris", 2100000), (fetch_id, "94080", "Vincennes", 49000),
            (fetch_id, "44109", "Nantes", 320000), (fetch_id, "31555", "Toulouse", 500000),
            (fetch_id, "34172", "Montpellier", 300000), (fetch_id, "93048", "Montreuil", None),
            (fetch_id, "2A004", "Ajaccio", 70000)]


def tables(day2_toulouse_status=404):
    return {
        "feed_fetches": fetches(day2_toulouse_status),
        "paris_feed": paris(1, D1) + paris(11, D2),
        "stands_feed": stands(2, "nantes", D1) + stands(12, "nantes", D2)
        + stands(3, "toulouse", D1) + stands(13, "toulouse", D2),
        "gbfs_status": gbfs_status(4, D1) + gbfs_status(14, D2),
        "gbfs_information": gbfs_information(5) + gbfs_information(15),
        "communes": communes(6) + communes(16),
    }


def write(spark, folder, rows_by_table=None):
    """Writes the scenario's raw tables as Parquet files under `folder`."""
    rows_by_table = rows_by_table or tables()
    for name, rows in rows_by_table.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).coalesce(1).write.mode(
            "overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
