"""Command line: run one job over a folder of tables and write its result.

    python -m citeweave list
    python -m citeweave run venue_topic_profile --tables /data/graph --out /data/out/profile

Jobs that have a prescribed output format (one CSV file, JSON lines, Parquet
with side tables) use their own writer; the rest are written as Parquet.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from citeweave.plans import (
    authors,
    catalogue,
    corpus,
    disambiguation,
    embeddings,
    graph,
    institutions,
    knowledge_base,
    linkage,
    network,
    recommendations,
    signatures,
    works,
)
from citeweave.streaming import jobs as streaming


def _parquet(df, path):
    df.write.parquet(path)


# job name -> (function of (spark, tables folder), writer of (DataFrame, output path))
JOBS = {
    "venue_topic_profile": (graph.venue_topic_profile, graph.write_venue_topic_profile),
    "output_by_year_type": (graph.output_by_year_type, _parquet),
    "references_by_citing_type": (graph.references_by_citing_type, _parquet),
    "publisher_volumes": (graph.publisher_volumes, _parquet),
    "zero_score_topic_links": (graph.zero_score_topic_links, _parquet),
    "citation_histogram": (graph.citation_histogram, _parquet),
    "id_profile": (graph.id_profile, _parquet),
    "approx_id_profile": (graph.approx_id_profile, _parquet),
    "citation_degree_summary": (graph.citation_degree_summary, _parquet),
    "top_cited_in_band": (graph.top_cited_in_band, _parquet),
    "topic_year_trends": (graph.topic_year_trends, _parquet),
    "institution_output": (graph.institution_output, _parquet),
    "approx_citation_quantiles": (graph.approx_citation_quantiles, _parquet),
    "paper_topic_levels": (graph.paper_topic_levels, _parquet),
    "papers_without_s2": (graph.papers_without_s2, _parquet),
    "conflicting_dois": (graph.conflicting_dois, _parquet),
    "duplicate_keys": (graph.duplicate_keys, _parquet),
    "convert_works_snapshot": (works.convert_works_snapshot, works.write_works_snapshot),
    "abstract_phrase_search": (works.abstract_phrase_search, _parquet),
    "works_with_multiple_ids": (works.works_with_multiple_ids, _parquet),
    "field_coverage": (works.field_coverage, _parquet),
    "retraction_report": (works.retraction_report, _parquet),
    "key_overlap": (works.key_overlap, _parquet),
    "compare_link_results": (works.compare_link_results, _parquet),
    "convert_s2_snapshot": (works.convert_s2_snapshot, works.write_s2_snapshot),
    "load_graph_papers": (corpus.load_graph_papers, _parquet),
    "rebuild_mag_abstracts": (corpus.rebuild_mag_abstracts, _parquet),
    "seed_papers_by_author": (corpus.seed_papers_by_author, _parquet),
    "seed_papers_by_topic": (corpus.seed_papers_by_topic, _parquet),
    "expand_by_citations": (corpus.expand_by_citations, _parquet),
    "citation_closure": (corpus.citation_closure, _parquet),
    "sample_graph": (corpus.sample_graph, _parquet),
    "paper_documents": (corpus.paper_documents, corpus.write_paper_documents),
    "enrich_corpus": (corpus.enrich_corpus, _parquet),
    "name_keys": (signatures.name_keys, _parquet),
    "mag_signatures": (signatures.mag_signatures, signatures.write_signatures),
    "s2_signatures": (signatures.s2_signatures, signatures.write_signatures),
    "openalex_signatures": (signatures.openalex_signatures, signatures.write_signatures),
    "name_pair_metrics": (signatures.name_pair_metrics, _parquet),
    "name_block_sizes": (signatures.name_block_sizes, _parquet),
    "author_affiliation_runs": (signatures.author_affiliation_runs, _parquet),
    "coauthor_edges": (signatures.coauthor_edges, _parquet),
    "link_mag_s2": (linkage.link_mag_s2, linkage.write_link_table),
    "attach_orcid": (linkage.attach_orcid, linkage.write_link_table),
    "authorship_edges": (linkage.authorship_edges, linkage.write_link_table),
    "link_openalex_s2": (linkage.link_openalex_s2, linkage.write_link_table),
    "link_publisher_authors": (linkage.link_publisher_authors, linkage.write_publisher_links),
    "person_id_crosswalk": (linkage.person_id_crosswalk, _parquet),
    "match_works_by_metadata": (linkage.match_works_by_metadata, _parquet),
    "pair_features": (disambiguation.pair_features, _parquet),
    "author_clusters": (disambiguation.author_clusters, _parquet),
    "pair_match_scores": (disambiguation.pair_match_scores, _parquet),
    "document_vectors": (embeddings.document_vectors, _parquet),
    "export_network": (network.export_network, _parquet),
    "similar_papers": (recommendations.similar_papers, _parquet),
    "compare_embeddings": (embeddings.compare_embeddings, _parquet),
    "attach_embeddings": (embeddings.attach_embeddings, embeddings.write_embedded_papers),
    "ingest_institution_registry": (institutions.ingest_institution_registry, _parquet),
    "institution_candidate_pairs": (institutions.institution_candidate_pairs, _parquet),
    "institution_watchlist": (institutions.institution_watchlist, _parquet),
    "merge_institutions": (institutions.merge_institutions, _parquet),
    "institution_merge_report": (institutions.institution_merge_report, _parquet),
    "enrich_institution_ids": (institutions.enrich_institution_ids, _parquet),
    "resolve_affiliations": (institutions.resolve_affiliations, _parquet),
    "author_profiles": (authors.author_profiles, _parquet),
    "unify_papers": (catalogue.unify_papers, _parquet),
    "corpus_side_tables": (corpus.corpus_side_tables, _parquet),
    "extract_countries": (knowledge_base.extract_countries, _parquet),
    "extract_organizations": (knowledge_base.extract_organizations, knowledge_base.write_organizations),
    "extract_publishers": (knowledge_base.extract_publishers, _parquet),
    "extract_journals": (knowledge_base.extract_journals, _parquet),
    "extract_conferences": (knowledge_base.extract_conferences, _parquet),
    "link_venue_publishers": (knowledge_base.link_venue_publishers, _parquet),
    "organization_roots": (knowledge_base.organization_roots, _parquet),
    "merge_topic_aliases": (knowledge_base.merge_topic_aliases, knowledge_base.write_topic_aliases),
    "stream_works_latest": (streaming.stream_works_latest, _parquet),
    "stream_openalex_signatures": (streaming.stream_openalex_signatures, _parquet),
    "stream_topic_link_counts": (streaming.stream_topic_link_counts, _parquet),
    "stream_daily_work_updates": (streaming.stream_daily_work_updates, _parquet),
}

# Jobs whose writer produces several outputs from the tables folder rather than one DataFrame.
MULTI_OUTPUT_JOBS = {
    "load_graph_papers": corpus.write_graph_papers,
    "sample_graph": corpus.write_graph_sample,
    "expand_by_citations": corpus.write_expanded_corpus,
    "pair_features": disambiguation.write_pair_features,
    "resolve_affiliations": institutions.write_resolved_authorships,
    "unify_papers": catalogue.write_catalogue,
    "corpus_side_tables": corpus.write_corpus_side_tables,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citeweave")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"citeweave-{args.job}").getOrCreate()
    if args.job in MULTI_OUTPUT_JOBS:
        result = MULTI_OUTPUT_JOBS[args.job](spark, args.tables, args.out)
        if result is not None:
            print(json.dumps(result))
        return 0
    job, writer = JOBS[args.job]
    writer(job(spark, args.tables), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
