"""Report documents as JSON, and the shape of the flagship plans."""

import re
import json

from adspend.plans import reports
from adspend.schema import DOCUMENT_COLUMNS
from tests.compare import same_rows


def test_documents_have_the_stored_members_in_order(spark, sf0001):
    docs = reports.report_documents_json(spark, sf0001).collect()
    rows = {tuple(r[k] for k in DOCUMENT_COLUMNS[:5]): r for r in reports.hourly_report(spark, sf0001).collect()}
    assert len(docs) == len(rows)
    for d in docs:
        parsed = json.loads(d.document)
        assert list(parsed) == DOCUMENT_COLUMNS
        row = rows[tuple(d[k] for k in DOCUMENT_COLUMNS[:5])]
        for k in DOCUMENT_COLUMNS:
            if isinstance(row[k], float):
                assert abs(parsed[k] - row[k]) <= 1e-9 * max(1.0, abs(row[k]))
            else:
                assert parsed[k] == row[k]
        assert "ReqDate" in parsed and "ReqHour" in parsed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark, sf0001):
    plan = plan_text(reports.hourly_report(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate" in plan and "HashAggregate" in plan


def test_hourly_report_aggregates_by_hash(spark, sf0001):
    for job in (reports.hourly_report, reports.hourly_report_gated, reports.report_per_file):
        assert "SortAggregate" not in plan_text(job(spark, sf0001))


def test_roll_ups_do_not_group_by_user(spark, sf0001):
    for job in (reports.creative_hourly_ctr, reports.bid_win_rate, reports.top_creatives_by_spend,
                reports.report_documents_json, reports.report_reconciliation):
        assert not re.search(r"hashpartitioning\([^)]*Uuid", plan_text(job(spark, sf0001)))
    assert re.search(r"hashpartitioning\([^)]*Uuid", plan_text(reports.hourly_report(spark, sf0001)))


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = reports.report_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "_id" in plan and "ReadSchema" in plan


def test_repartitioning_changes_nothing(spark, sf0001):
    from adspend.operators import report as rep
    from adspend.operators.enrich import derive
    from adspend.operators.parse import accepted, parse_records
    from adspend.schema import LINE_ID
    from adspend.sources.tables import read_table, registry
    lines = read_table(spark, sf0001, "adlog_lines")
    results = []
    for layout in (lines.coalesce(1), lines.repartition(7), lines.repartition(13, "value")):
        derived = derive(accepted(parse_records(layout, LINE_ID)))
        results.append(rep.report_with_new_audiences(derived, registry(spark, sf0001)).collect())
    assert same_rows(results[0], results[1]) and same_rows(results[1], results[2])


def test_row_level_flags_sum_to_the_report(spark, sf0001):
    from adspend.operators import report as rep
    from adspend.operators.audience import with_first_seen
    from adspend.plans import records

    assert same_rows(rep.hourly_report(records.enrich_log(spark, sf0001)).collect(),
                     reports.hourly_report(spark, sf0001).collect())
    gated = with_first_seen(records.derived_records(spark, sf0001), gated=True)
    assert same_rows(rep.hourly_report(gated).collect(), reports.hourly_report_gated(spark, sf0001).collect())
