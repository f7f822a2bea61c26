"""Landed responses for the tests of decoding and loading. All games here are made up."""

import copy
import datetime as dt
import json

from tierwise import schemas

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
TIER = {"massGameID": 999, "tierNumber": 1, "prizeAmount": 500, "totalPrizes": 10, "paidPrizes": 4,
        "prizesRemaining": 6, "prizeDescription": "$500", "type": "cash"}
DETAIL = {"massGameID": 7, "gameName": "Lucky Seven", "gameIdentifier": "lucky-seven", "startDate": "2024-07-02",
          "ticketCost": 5, "odds": "1 in 4.00", "prizeTiers": [TIER],
          "prizeTierInfo": {"text": {"content": [{"content": [
              {"value": "About this game"}, {"value": "approximately 12,000 tickets"}]}]}}}
ABSENT = object()


def detail(**changes) -> str:
    """The base detail with keys set, or removed by ``ABSENT``."""
    out = copy.deepcopy(DETAIL) | changes
    return json.dumps({k: v for k, v in out.items() if v is not ABSENT})


def tier(**changes) -> dict:
    return TIER | changes


def nodes(*values) -> dict:
    """Rich text whose only block has these nodes."""
    return {"text": {"content": [{"content": list(values)}]}}


def responses(spark, bodies, fetch_id=1):
    """One detail response for each body, or (status, body), in catalog order; None: nothing landed."""
    rows = []
    for pos, body in enumerate(bodies):
        status, text = body if isinstance(body, tuple) else (200, body)
        if text is not None:
            rows.append((fetch_id * 1000 + pos, fetch_id, pos, pos + 1, T0, T0, status, text))
    return spark.createDataFrame(rows, schemas.DETAIL_RESPONSES)


def catalogs(spark, *bodies):
    """One catalog run for each body, or (status, body), a day apart."""
    rows = [(k + 1, T0 + dt.timedelta(days=k), *(b if isinstance(b, tuple) else (200, b))) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.CATALOG_FETCHES)


def land(df, folder, name):
    """Write ``df`` as one Parquet file into the landing folder."""
    folder.mkdir(exist_ok=True)
    df.toPandas().to_parquet(folder / f"{name}.parquet", index=False, coerce_timestamps="us")
