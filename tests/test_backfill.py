"""Monthly files with types of their own, added to a stored Silver table."""

from tripflow.operators.cleaning import valid_trips
from tripflow.plans import queries


def test_schema_drift_names_columns_that_need_a_cast(spark, data_root):
    report = queries.silver_schema_drift_report(spark, f"{data_root}/sf0.001")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()}
    assert len(found) == report.count()
    assert found["yellow", "2023-11", "VendorID"] == ("bigint", "int", True)
    assert found["yellow", "2023-11", "airport_fee"] == ("double", None, False)
    assert found["green", "2024-01", "lpep_pickup_datetime"] == ("timestamp_ntz", "timestamp_ntz", False)
    assert not any(column == "file_month" for *_, column in found)
