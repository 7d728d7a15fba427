"""Tree, key-export, archive-listing and cross-source reports against reference SQL."""

from __future__ import annotations

import pytest

from radlog.operators import linked_sql as Q
from radlog.operators.linked import first_lines, study_accessions
from radlog.operators.store import store_events_raw
from radlog.plans import linked as J
from radlog.sources.tables import processed_files, server_lines
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("tree_rejects", J.tree_rejects, Q.TREE_REJECTS_SQL),
    ("tree_studies", J.tree_studies, Q.TREE_STUDIES_SQL),
    ("tree_series", J.tree_series, Q.TREE_SERIES_SQL),
    ("tree_study_facts", J.tree_study_facts, Q.TREE_STUDY_FACTS_SQL),
    ("trees_for_accessions", J.trees_for_accessions, Q.TREES_FOR_ACCESSIONS_SQL),
    ("described_transfer_summary", J.described_transfer_summary, Q.DESCRIBED_TRANSFER_SUMMARY_SQL),
    ("incomplete_studies", J.incomplete_studies, Q.INCOMPLETE_STUDIES_SQL),
    ("cpt_transfer_stats", J.cpt_transfer_stats, Q.CPT_TRANSFER_STATS_SQL),
    ("running_instance_total", J.running_instance_total, Q.RUNNING_INSTANCE_TOTAL_SQL),
    ("latest_accession_per_study", J.latest_accession_per_study, Q.LATEST_ACCESSION_PER_STUDY_SQL),
    ("key_conflicts", J.key_conflicts, Q.KEY_CONFLICTS_SQL),
    ("accession_mismatches", J.accession_mismatches, Q.ACCESSION_MISMATCHES_SQL),
    ("missing_artifacts", J.missing_artifacts, Q.MISSING_ARTIFACTS_SQL),
    ("folder_inventory", J.folder_inventory, Q.FOLDER_INVENTORY_SQL),
    ("study_folder_sizes", J.study_folder_sizes, Q.STUDY_FOLDER_SIZES_SQL),
    ("series_folder_summary", J.series_folder_summary, Q.SERIES_FOLDER_SUMMARY_SQL),
    ("resolve_study_dirs", J.resolve_study_dirs, Q.RESOLVE_STUDY_DIRS_SQL),
    ("end_to_end_turnaround", J.end_to_end_turnaround, Q.END_TO_END_TURNAROUND_SQL),
    ("unprocessed_accessions", J.unprocessed_accessions, Q.UNPROCESSED_ACCESSIONS_SQL),
    ("enriched_store_events", J.enriched_store_events, Q.ENRICHED_STORE_EVENTS_SQL),
    ("receiver_tree_series_diff", J.receiver_tree_series_diff, Q.RECEIVER_TREE_SERIES_DIFF_SQL),
    ("accession_per_study", J.accession_per_study, Q.ACCESSION_PER_STUDY_SQL),
    ("receiver_node_load", J.receiver_node_load, Q.RECEIVER_NODE_LOAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("reduced", [study_accessions, first_lines])
def test_events_are_reduced_without_sorting_them(spark, small, reduced):
    plan = reduced(store_events_raw(server_lines(spark, small)))._jdf.queryExecution().executedPlan().toString()
    nearest_to_scan = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate" in nearest_to_scan, plan


def test_running_total_orders_no_whole_table_in_one_task(spark, small):
    plan = J.running_instance_total(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "SinglePartition" not in plan, plan


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    links = duckdb_rows(folder, f"""
        SELECT accession, study_uid FROM ({Q.STORE_EVENTS_SQL}) e
        UNION ALL SELECT accession, study_uid FROM ({Q.TREE_STUDY_FACTS_SQL}) f
        UNION ALL SELECT accession_number, study_uid FROM ({Q.LATEST_ACCESSION_PER_STUDY_SQL}) k""")
    edges = [(("a", a), ("s", s)) for a, s in links.itertuples(index=False)
             if isinstance(a, str) and isinstance(s, str)]
    comp = _union_find_components(edges)
    members = {}
    for node, root in comp.items():
        members.setdefault(root, []).append(node)
    want = {}
    for nodes in members.values():
        studies = sorted(v for k, v in nodes if k == "s")
        accs = [v for k, v in nodes if k == "a"]
        for s in studies:
            want[s] = (studies[0], len(studies), len(accs))
    got = {r["study_uid"]: (r["component_id"], r["studies"], r["accessions"])
           for r in J.accession_study_components(spark, folder).collect()}
    assert got == want
    assert any(v[1] > 1 for v in want.values()) or len(want) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_turnaround_by_model_ranks(spark, request, which):
    import math
    folder = request.getfixturevalue(which)
    turn = duckdb_rows(folder, Q.END_TO_END_TURNAROUND_SQL)
    models = duckdb_rows(folder, f"SELECT accession, series_no, model FROM ({Q.JOB_MODELS_SQL}) m")
    joined = turn.merge(models, on=["accession", "series_no"], how="left")
    got = {r["model"]: r for r in J.turnaround_by_model(spark, folder).collect()}
    groups = {}
    for model, v in zip(joined["model"], joined["turnaround_minutes"]):
        key = model if isinstance(model, str) else None
        groups.setdefault(key, []).append(v)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        xs = sorted(v for v in vals if v == v and v is not None)
        row = got[key]
        assert row["series"] == len(vals) and row["with_turnaround"] == len(xs)
        if not xs:
            assert row["p50_minutes"] is None
            continue
        assert abs(row["max_minutes"] - xs[-1]) < 1e-9
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            ranks = [i + 1 for i, v in enumerate(xs) if abs(v - row[col]) < 1e-9]
            assert min(abs(r - math.ceil(q * len(xs))) for r in ranks) <= math.ceil(0.01 * len(xs))


def test_running_total_across_files_and_blocks(spark):
    from radlog.operators.linked import running_instance_total
    # Made-up first appearances for the test: three files, studies spread over small blocks.
    rows, facts = [], []
    k = 0
    for f in ("a.log", "b.log", "c.log"):
        for line in (1, 2, 5, 9, 10, 17):
            rows.append((f, line, f"s{k}"))
            facts.append((f"s{k}", k % 4 + 1))
            k += 1
    events = spark.createDataFrame(rows, "log_file string, line_no bigint, study_uid string")
    tree = spark.createDataFrame(facts, "study_uid string, ninstances bigint")
    got = {r["study_uid"]: r["ninstances_running"] for r in running_instance_total(events, tree, block_size=4).collect()}
    total, want = 0, {}
    for (f, line, s), (_, n) in sorted(zip(rows, facts)):
        total += n
        want[s] = total
    assert got == want
