"""Automatic encoding of small tables, compared with values worked out by hand."""

from featureworks.operators.encoding import Roles, fit_encoder

SCHEMA = "id long, amount double, visits int, shop string, note string"


def encode(spark, rows, roles, **limits):
    df = spark.createDataFrame(rows, SCHEMA)
    enc = fit_encoder(df, roles, **limits)
    out = enc.transform(df, ["id"])
    return enc, out, {r["id"]: dict(zip(enc.slots, r["features"].toArray())) for r in out.collect()}


def test_fills_levels_and_support(spark):
    rows = [(1, 1.0, 3, "a", None), (2, None, None, "a", None), (3, 3.0, 5, "b", None),
            (4, 2.0, 3, "b", None), (5, 2.0, 5, "c", None), (6, 2.0, 7, None, None)]
    roles = Roles(None, {"amount": "real", "visits": "integral", "shop": "picklist"})
    _, _, got = encode(spark, rows, roles, top_levels=1, min_support=2)
    assert got[2]["amount"] == 2.0 and got[2]["amount__missing"] == 1
    # 3 and 5 visits are equally frequent; the smaller one fills, whatever the order of rows.
    assert got[2]["visits"] == 3 and got[1]["visits__missing"] == 0
    assert [got[i]["shop__0"] for i in range(1, 7)] == [1, 1, 0, 0, 0, 0]
    assert [got[i]["shop__other"] for i in range(1, 7)] == [0, 0, 1, 1, 1, 0]
    assert [got[i]["shop__missing"] for i in range(1, 7)] == [0, 0, 0, 0, 0, 1]


def test_text_slots_count_every_token_and_split_once(spark):
    rows = [(1, None, None, None, "Red shoes, red hat"), (2, None, None, None, "RED"), (3, None, None, None, None),
            (4, None, None, None, " ,; ")]
    enc, out, got = encode(spark, rows, Roles(None, {"note": "text"}), text_width=8)
    assert len(enc.slots) == 8
    assert [sum(got[i].values()) for i in range(1, 5)] == [4, 1, 0, 0]
    red = max(got[2], key=got[2].get)
    assert got[1][red] >= 2
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(lower(") == 1
