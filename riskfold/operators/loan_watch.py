"""What the credit bureau has reported about a borrower since the loan was decided."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators import bureau

#: Features that are compared, with the name of their change; a rise of the first two is a warning.
CHANGES = {"monthsinarrears": "arrears_change", "Non_Performing_Accounts": "non_performing_change", "Total_Enquiries": "enquiries_change"}
BALANCE = "Average_Balance"


def loan_early_warnings(applications: DataFrame, pulls: DataFrame) -> DataFrame:
    """Loans whose borrower has a usable bureau report after the decision, with what changed since the one known at the decision.

    Of the reports after ``decided_at`` and of those up to it the latest counts, ties going to the greatest pull id.
    A loan without an earlier report stays, with null changes.  ``worse`` tells whether arrears or non-performing
    accounts rose; a change that is null, because one report lacks the value, is no rise.

    Each payload is parsed once and only the compared values are shuffled.  Repeated deliveries change nothing.
    """
    wanted = dict(zip(bureau.FEATURE_COLUMNS, bureau.all_feature_columns(), strict=True))
    values = [wanted[name] for name in (*CHANGES, BALANCE)]
    reports = bureau.with_derived(bureau.parse_reports(pulls)).select("application_id", "pulled_at", "pull_id", *values)
    loans = applications.select("loan_id", "application_id", "decided_at").dropDuplicates(["loan_id"])
    report = F.struct("pull_id", *CHANGES, BALANCE)
    order, later = F.struct("pulled_at", "pull_id"), F.col("pulled_at") > F.col("decided_at")
    pairs = loans.join(reports, "application_id").groupBy("loan_id", "application_id").agg(
        F.max_by(report, F.when(~later, order)).alias("old"), F.max_by(report, F.when(later, order)).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    changes = {change: new[name] - old[name] for name, change in CHANGES.items()}
    rise = F.coalesce(changes["arrears_change"] > 0, F.lit(False)) | F.coalesce(changes["non_performing_change"] > 0, F.lit(False))
    return pairs.where(new.isNotNull()).select(
        "loan_id", "application_id", old["pull_id"].alias("decision_pull_id"), new["pull_id"].alias("latest_pull_id"),
        *(c.cast("double" if name == "arrears_change" else "bigint").alias(name) for name, c in changes.items()),
        old[BALANCE].alias("decision_balance"), new[BALANCE].alias("latest_balance"), F.when(old.isNotNull(), rise).alias("worse"),
    )
