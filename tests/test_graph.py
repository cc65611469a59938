"""Graph statistics jobs against their reference SQL, on two table sizes and the odd rows."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql

from citeweave.plans import graph

CASES = [
    (graph.venue_topic_profile, graph.VENUE_TOPIC_PROFILE_SQL),
    (graph.output_by_year_type, graph.OUTPUT_BY_YEAR_TYPE_SQL),
    (graph.publisher_volumes, graph.PUBLISHER_VOLUMES_SQL),
    (graph.references_by_citing_type, graph.REFERENCES_BY_CITING_TYPE_SQL),
    (graph.zero_score_topic_links, graph.ZERO_SCORE_TOPIC_LINKS_SQL),
    (graph.citation_histogram, graph.CITATION_HISTOGRAM_SQL),
    (graph.id_profile, graph.ID_PROFILE_SQL),
    (graph.citation_degree_summary, graph.CITATION_DEGREE_SUMMARY_SQL),
    (graph.top_cited_in_band, graph.TOP_CITED_IN_BAND_SQL),
    (graph.topic_year_trends, graph.TOPIC_YEAR_TRENDS_SQL),
    (graph.institution_output, graph.INSTITUTION_OUTPUT_SQL),
    (graph.paper_topic_levels, graph.PAPER_TOPIC_LEVELS_SQL),
    (graph.papers_without_s2, graph.PAPERS_WITHOUT_S2_SQL),
    (graph.conflicting_dois, graph.CONFLICTING_DOIS_SQL),
    (graph.duplicate_keys, graph.DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_job_matches_sql(spark, medium_dir, odd_dir, job, sql):
    for folder in (medium_dir, odd_dir):
        assert_matches_sql(job(spark, folder), sql, folder)


def test_venue_shares_sum_to_one(spark, medium_dir):
    from pyspark.sql import functions as F

    sums = graph.venue_topic_profile(spark, medium_dir).groupBy("journal_id").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())


def test_venue_profile_example(spark):
    """Three papers with topics {1,2,3}, {1,2,4}, {1,5} in one journal give 3/8, 2/8, 1/8, 1/8, 1/8."""
    papers = spark.createDataFrame(
        [(i, 1, i, 2000) for i in range(1, 16)], "paper_id long, journal_id long, mag_rank int, pub_year int"
    )
    # with 15 papers the best-ranked fifth is papers 1-3 and the newest fifth is the same three (ties by id)
    links = spark.createDataFrame(
        [(1, 1, 0.5), (1, 2, 0.5), (1, 3, 0.5), (2, 1, 0.1), (2, 2, 0.1), (2, 4, 0.1), (3, 1, 0.0), (3, 5, 0.0),
         (3, 5, 0.0), (9, 7, 1.0)],
        "paper_id long, field_of_study_id long, score double",
    )
    got = {r.topic_id: r.share for r in graph.venue_topic_profile_of(papers, links).collect()}
    assert got == pytest.approx({1: 3 / 8, 2: 2 / 8, 3: 1 / 8, 4: 1 / 8, 5: 1 / 8})


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    import math

    from pyspark.sql import functions as F

    approx = {r.journal_id: r for r in graph.approx_citation_quantiles(spark, medium_dir).collect()}
    papers = (
        spark.read.parquet(f"{medium_dir}/papers.parquet")
        .filter(F.col("journal_id").isNotNull() & F.col("citation_count").isNotNull())
        .groupBy("journal_id")
        .agg(F.sort_array(F.collect_list("citation_count")).alias("v"))
        .collect()
    )
    for row in papers:
        values, n = row.v, len(row.v)
        got = approx[row.journal_id]
        assert got.papers == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got.q50), (0.9, got.q90), (0.99, got.q99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert any(abs(r - exact_rank) <= tol for r in ranks)


def test_approx_profile_within_five_percent(spark, medium_dir):
    exact = graph.id_profile(spark, medium_dir).first()
    approx = graph.approx_id_profile(spark, medium_dir).first()
    assert approx.rows == exact.rows
    for c in ("papers", "authors", "affiliations", "names"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
