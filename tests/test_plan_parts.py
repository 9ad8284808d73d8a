"""The imputation plan from stored results of batches; the loans are invented."""

from __future__ import annotations

from riskfold.operators import imputation as imp
from riskfold.operators.plan_parts import store_batch, stored_plan

SCHEMA = "loan_id bigint, amount double, purpose string, empty int, default int"


def test_parts_merge(spark, scratch):
    rows = [
        (i, None if i % 4 == 0 else float("nan") if i % 9 == 0 else float(i % 50), None if i % 3 == i % 2 else f"p{i % 5}", None, None if i % 11 == 0 else int(i % 7 < 3))
        for i in range(600)
    ]
    batches = [rows[:100], [], rows[100:450], rows[450:]]
    for number, batch in enumerate(batches):
        store_batch(spark.createDataFrame(batch, SCHEMA), scratch, number)
    store_batch(spark.createDataFrame(batches[2], SCHEMA), scratch, 2)
    for last, count in enumerate((100, 100, 450, 600)):
        loans = spark.createDataFrame(rows[:count], SCHEMA)
        plan = {r["column_name"]: r for r in stored_plan(spark, scratch, last).collect()}
        want = {r["column_name"]: (r["missing_count"], r["chi2"], r["decision"]) for r in imp.imputation_plan(loans).collect()}
        assert {c: (r["missing_count"], r["chi2"], r["decision"]) for c, r in plan.items()} == want
        for column, row in plan.items():
            must = row["decision"] == imp.MUST
            assert (row["mode"] is not None) == (must and column == "purpose") and (row["approx_median"] is not None) == (must and column == "amount")
        if plan["amount"]["decision"] == imp.MUST:
            values = [r[1] for r in rows[:count] if r[1] is not None and r[1] == r[1]]
            assert max(sum(v < plan["amount"]["approx_median"] for v in values), sum(v > plan["amount"]["approx_median"] for v in values)) <= 0.51 * len(values)
        if plan["purpose"]["decision"] == imp.MUST:
            assert plan["purpose"]["mode"] == imp.global_modes(loans, ["purpose"]).first()["mode"]
    assert plan["empty"]["decision"] == imp.MUST


def test_no_rows_at_all(spark, scratch):
    store_batch(spark.createDataFrame([], SCHEMA), scratch, 1)
    assert stored_plan(spark, scratch, 1).collect() == []
