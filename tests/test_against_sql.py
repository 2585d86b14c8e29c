"""Compare jobs that can be expressed in SQL with reference queries run on DuckDB."""

import duckdb
import pytest

from lodgebook.plans import (
    analysis,
    analysis_sql,
    facilities,
    facilities_sql,
    parsing,
    parsing_sql,
    planning,
    planning_sql,
    snapshots,
    snapshots_sql,
    upkeep,
    upkeep_sql,
)
from lodgebook.schemas import TABLE_SCHEMAS
from lodgebook.streaming import cards, cards_sql
from tests.support.compare import assert_same_rows

REFERENCE_SQL_BY_JOB = {
    planning.pair_place_lists: planning_sql.PAIRED_PLACE_LISTS,
    planning.search_plan: planning_sql.SEARCH_PLAN,
    planning.freshness_guard: planning_sql.PLACE_FRESHNESS,
    planning.label_pages: planning_sql.PAGE_LABELS,
    parsing.parse_card_identity: parsing_sql.CARD_IDENTITIES,
    parsing.parse_price: parsing_sql.CARD_PRICES,
    parsing.parse_rating: parsing_sql.CARD_RATINGS,
    parsing.parse_room_tokens: parsing_sql.ROOM_TOKENS,
    parsing.parse_room_info: parsing_sql.STORED_ROOM_COUNTS,
    parsing.parse_room_info_corrected: parsing_sql.INTENDED_ROOM_COUNTS,
    parsing.room_info_anomalies: parsing_sql.ROOM_ANOMALIES,
    parsing.validate_cards: parsing_sql.CARD_VALIDATION_ERRORS,
    facilities.facility_flags: facilities_sql.CARD_FLAGS,
    facilities.unknown_facilities: facilities_sql.UNKNOWN_FACILITIES,
    facilities.discover_facilities: facilities_sql.DISCOVERED_FACILITIES,
    facilities.facility_column_names: facilities_sql.FACILITY_COLUMN_NAMES,
    facilities.extend_facility_schema: facilities_sql.EXTENDED_VOCABULARY,
    snapshots.stack_snapshot_layouts: snapshots_sql.UNIONED_SNAPSHOTS,
    snapshots.clean_price_reviews: snapshots_sql.SNAPSHOT_PRICES_AND_REVIEWS,
    snapshots.clean_room_info: snapshots_sql.SNAPSHOT_ROOM_COUNTS,
    snapshots.clean_facilities: snapshots_sql.SNAPSHOT_FLAGS,
    snapshots.snapshot_head_tail: snapshots_sql.SNAPSHOT_HEAD_AND_TAIL,
    snapshots.snapshot_row_counts: snapshots_sql.SNAPSHOT_ROW_COUNTS,
    snapshots.snapshot_cell_equality: snapshots_sql.EQUAL_CELLS,
    snapshots.snapshot_match_counts: snapshots_sql.EQUAL_CELL_COUNTS,
    snapshots.snapshot_listing_diff: snapshots_sql.LISTING_MOVES,
    upkeep.conform_datasets: upkeep_sql.CONFORMED_HISTORY,
    upkeep.compact_datasets: upkeep_sql.COMPACTED_HISTORY,
    upkeep.append_to_datasets: upkeep_sql.HISTORY_WITH_NEW_CARDS,
    upkeep.legacy_backfill: upkeep_sql.BACKFILLED_RECORDS,
    upkeep.current_listings_upsert: upkeep_sql.CURRENT_LISTINGS,
    upkeep.listing_versions: upkeep_sql.LISTING_VERSIONS,
    analysis.dataset_profile: analysis_sql.NUMERIC_PROFILE,
    analysis.misfiled_pages: analysis_sql.MISFILED_PAGES,
    analysis.comparable_listings: analysis_sql.COMPARABLE_LISTINGS,
    analysis.crawl_gaps: analysis_sql.RECORDING_GAPS,
    analysis.filter_label_audit: analysis_sql.WRONG_LABELS,
    analysis.corrected_search_labels: analysis_sql.CORRECTED_LABELS,
    analysis.room_spot_check: analysis_sql.SPECIAL_ROOMS,
    analysis.daily_listings: analysis_sql.DAILY_LISTINGS,
    analysis.price_changes: analysis_sql.PRICE_CHANGES,
    analysis.price_outliers: analysis_sql.PRICE_OUTLIERS,
    analysis.review_growth: analysis_sql.REVIEW_GROWTH,
    analysis.daily_market_summary: analysis_sql.DAILY_MARKET_SUMMARY,
    analysis.price_index: analysis_sql.PRICE_INDEX,
    analysis.listing_churn: analysis_sql.LISTING_CHURN,
    analysis.superhost_premium: analysis_sql.SUPERHOST_PREMIUM,
    analysis.top_rated_listings: analysis_sql.TOP_RATED_LISTINGS,
    analysis.facility_prevalence: analysis_sql.FACILITY_PREVALENCE,
    analysis.facility_bundles: analysis_sql.FACILITY_BUNDLES,
    analysis.place_overlap: analysis_sql.PLACE_OVERLAP,
    analysis.market_clusters: analysis_sql.MARKET_CLUSTERS,
    analysis.relisting_groups: analysis_sql.RELISTING_GROUPS,
    cards.stream_current_prices: cards_sql.CURRENT_PRICES,
    cards.stream_unknown_facilities: cards_sql.DAILY_UNKNOWN_FACILITIES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(results, tables_dir, job):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(REFERENCE_SQL_BY_JOB[job]).to_arrow_table().to_pylist()
    assert_same_rows(results[job].result(), expected)
