"""Master products of keys that the mapping ties together."""

from __future__ import annotations

from cellarbook.operators.masters import product_master


def test_chains_and_keys_written_alike(spark):
    chain = [(p, f"s{p}") for p in range(20, 60)] + [(p + 1, f"s{p}") for p in range(20, 59)]
    links = [(9, "7"), (10, "7"), *chain, (20, "s20")]
    erp = spark.createDataFrame([(9, 1.0), (9, 2.0), (7, 1.0)], "product_id int, price double")
    web = spark.createDataFrame([("7", 1.0), ("07", 1.0), ("s20 ", 1.0)], "id_web string, total_sales double")
    got = {(r.side, r.key): (r.master_id, r.members) for r in
           product_master(erp, spark.createDataFrame(links, "product_id int, id_web string"), web).collect()}
    assert got == {
        ("product", "9"): (9, 3), ("product", "10"): (9, 3), ("sku", "7"): (9, 3),
        ("product", "7"): (7, 1), ("sku", "07"): (None, 1), ("sku", "s20 "): (None, 1),
        **{("product", str(p)): (20, 80) for p in range(20, 60)}, **{("sku", f"s{p}"): (20, 80) for p in range(20, 60)},
    }
