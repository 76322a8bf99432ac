"""Output files written by the queries when run on the sample warehouse."""

from collections import Counter

import pytest

from tests.support import (
    to_multiset,
    csv_records,
    current_version_path,
    export_folders,
    json_lines,
    read_parquet_records,
    run_sql,
)
from venuedex.plans import master_reports_sql, master_sql, responses_sql, terms_sql


def query_param(name, *values):
    return pytest.param(*values, marks=pytest.mark.query(name), id=name)


@pytest.mark.parametrize(
    "source",
    [
        query_param("map_directory_build", "map"),
        query_param("web_directory_build", "web"),
        query_param("supermarket_directory_build", "market"),
        query_param("free_text_directory_build", "free"),
        query_param("map_directory_refresh", "map"),
        query_param("web_directory_refresh", "web"),
    ],
)
def test_each_dataset_has_one_csv_and_one_json_output(run, source):
    expected_counts = Counter((row["dataset"], row["name"] or "") for row in run.rows)
    for file_format, reader in (("csv", csv_records), ("json", json_lines)):
        outputs = [
            reader(directory)
            for directory in export_folders(run.out / source, file_format).values()
        ]
        assert len(outputs) == len({dataset for dataset, _ in expected_counts})
        assert (
            Counter(
                (row["dataset"], row["name"] or "")
                for output in outputs
                for row in output
            )
            == expected_counts
        )


@pytest.mark.query("map_directory_build")
def test_search_job_writes_reports(run, sample):
    reports_dir = run.out / "map/reports"
    row_counts = {
        row["dataset"]: row["total_rows"]
        for row in json_lines(reports_dir / "coverage")
    }
    assert row_counts == Counter(row["dataset"] for row in run.rows)
    assert max(row["position"] for row in json_lines(reports_dir / "top_tags")) == 8
    invalid_responses = run_sql(
        sample, f"FROM ({responses_sql.RESPONSE_QUARANTINE}) WHERE api = 'map'"
    )
    reported = json_lines(reports_dir / "unusable_responses")
    assert sorted(row["response_id"] for row in reported) == sorted(
        row["response_id"] for row in invalid_responses
    )


@pytest.mark.query("free_text_directory_build")
def test_rejected_terms_are_reported(run, sample):
    rejected_terms = run_sql(
        sample, f"FROM ({terms_sql.TERM_NORMALIZE}) WHERE NOT is_valid"
    )
    reported = json_lines(run.out / "free/reports/refused_terms")
    assert sorted(row["run_id"] for row in reported) == sorted(
        row["run_id"] for row in rejected_terms
    )


@pytest.mark.query("master_directory_build")
def test_master_is_exported_in_order_with_reports(run, sample):
    expected_names = [
        row["name"] for row in sorted(run.rows, key=lambda row: row["position"])
    ]
    assert [
        row["name"]
        for row in csv_records(current_version_path(run.out / "master") / "csv")
    ] == expected_names
    assert [
        row["name"]
        for row in json_lines(current_version_path(run.out / "master") / "json")
    ] == expected_names
    agg_exprs = "sum(input_rows) AS combined_rows, sum(duplicate_rows) AS duplicate_rows, sum(kept_rows) AS final_rows"
    reports_dir = run.out / "master/reports"
    expected_counts = run_sql(
        sample, f"SELECT {agg_exprs} FROM ({master_reports_sql.MASTER_STAGE_COUNTS})"
    )
    assert json_lines(reports_dir / "row_counts") == expected_counts
    assert to_multiset(json_lines(reports_dir / "top_counts")) == to_multiset(
        run_sql(sample, master_reports_sql.MASTER_TOP_COUNTS)
    )


@pytest.mark.query("master_refresh_changes")
def test_applying_changes_to_previous_master_matches_export(run, sample):
    previous_master = {
        (row["source_rank"], row["row_id"]): row
        for row in run_sql(sample, master_sql.MASTER_ROWS)
    }
    removed_keys = {(row["old_source_rank"], row["old_row_id"]) for row in run.rows}
    merged_rows = [
        row for key, row in previous_master.items() if key not in removed_keys
    ] + [row for row in run.rows if row["name"]]
    exported = [
        (row["name"], row["neighborhood"])
        for row in json_lines(current_version_path(run.out / "master") / "json")
    ]
    assert sorted(exported) == sorted(
        (row["name"], row["neighborhood"]) for row in merged_rows
    )
    assert {row["change"] for row in run.rows} == {
        "inserted",
        "deleted",
        "promoted",
        "replaced",
    }


@pytest.mark.query("response_quarantine")
def test_every_response_is_validated_or_quarantined_once(run, sample):
    validated = read_parquet_records(run.out / "responses/map/verdict=validated")
    quarantined = read_parquet_records(run.out / "responses/map/verdict=quarantine")
    raw_payloads = {
        row["response_id"]: row["payload"]
        for row in read_parquet_records(f"{sample}/map_responses.parquet")
    }
    assert sorted(
        (row["response_id"], row["payload"]) for row in validated + quarantined
    ) == sorted(raw_payloads.items())
    assert len(quarantined) == sum(row["api"] == "map" for row in run.rows)


@pytest.mark.query("listing_files_read")
def test_malformed_records_are_quarantined(run):
    malformed = [
        row
        for row in read_parquet_records(run.out / "quarantine")
        if row["file_id"] == 2
    ]
    assert sorted(
        (row["record_no"], row["fault"], row["record"]) for row in malformed
    ) == [
        (2, "field_count", "1,2"),
        (4, "unclosed_quote", '1,"open,2\n3,4,5\n'),
    ]


@pytest.mark.query("run_request_validation")
def test_rejected_runs_are_written(run):
    rejected_runs = {
        row["run_id"]: row["status"]
        for row in read_parquet_records(run.out / "refused")
    }
    assert rejected_runs == {
        row["run_id"]: row["status"] for row in run.rows if row["status"] != "ok"
    }


@pytest.mark.query("link_enrichment_merge")
@pytest.mark.parametrize("table", ["map_listings", "web_venues"])
def test_enrichment_changes_only_links_column(run, sample, table):
    source_rows = read_parquet_records(f"{sample}/{table}.parquet")
    columns = [column for column in source_rows[0] if column != "links_on_site"]
    enriched_rows = read_parquet_records(run.out / f"enriched/{table}.parquet")
    assert to_multiset(
        {c: row[c] for c in columns} for row in enriched_rows
    ) == to_multiset({c: row[c] for c in columns} for row in source_rows)


@pytest.mark.parametrize(
    "api",
    [query_param("stream_map_ingest", "map"), query_param("stream_web_ingest", "web")],
)
def test_ingest_runs_in_micro_batches_and_quarantines_invalid_responses(
    run, sample, api
):
    assert len(list((run.out / "checkpoint/commits").glob("[0-9]*"))) == 3
    invalid_responses = run_sql(
        sample, f"FROM ({responses_sql.RESPONSE_QUARANTINE}) WHERE api = '{api}'"
    )
    quarantined = read_parquet_records(run.out / "quarantine")
    assert {row["response_id"] for row in quarantined} == {
        row["response_id"] for row in invalid_responses
    }
