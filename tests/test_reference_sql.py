"""Every query with reference SQL returns the same rows as that SQL over the same feeds."""

import pytest

from conftest import assert_same_rows, data_dir, duck_views
from velostar.plans import (
    analytics,
    approx,
    audits,
    consolidation,
    knowledge,
    readings,
    reconciliation,
    snapshot,
    star,
    versions,
)
from velostar.sources import feeds

CASES = {
    "scan_paris_feed": (feeds.scan_paris_feed, feeds.SCAN_PARIS_FEED_SQL),
    "scan_nantes_feed": (feeds.scan_nantes_feed, feeds.SCAN_NANTES_FEED_SQL),
    "scan_locations_feed": (feeds.scan_locations_feed, feeds.SCAN_LOCATIONS_FEED_SQL),
    "scan_communes_feed": (feeds.scan_communes_feed, feeds.SCAN_COMMUNES_FEED_SQL),
    "consolidate_cities": (consolidation.consolidate_cities, consolidation.CONSOLIDATE_CITIES_SQL),
    "cities_from_station_feed": (consolidation.cities_from_station_feed, consolidation.CITIES_FROM_STATION_FEED_SQL),
    "consolidate_paris_stations": (
        consolidation.consolidate_paris_stations,
        consolidation.CONSOLIDATE_PARIS_STATIONS_SQL,
    ),
    "consolidate_nantes_stations": (
        consolidation.consolidate_nantes_stations,
        consolidation.CONSOLIDATE_NANTES_STATIONS_SQL,
    ),
    "consolidate_paris_statements": (
        consolidation.consolidate_paris_statements,
        consolidation.CONSOLIDATE_PARIS_STATEMENTS_SQL,
    ),
    "consolidate_nantes_statements": (
        consolidation.consolidate_nantes_statements,
        consolidation.CONSOLIDATE_NANTES_STATEMENTS_SQL,
    ),
    "latest_station_snapshot": (consolidation.latest_station_snapshot, consolidation.LATEST_STATION_SNAPSHOT_SQL),
    "build_dim_city": (star.build_dim_city, star.BUILD_DIM_CITY_SQL),
    "build_dim_station": (star.build_dim_station, star.BUILD_DIM_STATION_SQL),
    "build_fact_station_statement": (star.build_fact_station_statement, star.BUILD_FACT_STATION_STATEMENT_SQL),
    "validate_feed_days": (audits.validate_feed_days, audits.VALIDATE_FEED_DAYS_SQL),
    "check_required_fields": (audits.check_required_fields, audits.CHECK_REQUIRED_FIELDS_SQL),
    "conflicting_feed_records": (audits.conflicting_feed_records, audits.CONFLICTING_FEED_RECORDS_SQL),
    "orphan_city_readings": (audits.orphan_city_readings, audits.ORPHAN_CITY_READINGS_SQL),
    "cross_network_code_clashes": (audits.cross_network_code_clashes, audits.CROSS_NETWORK_CODE_CLASHES_SQL),
    "ambiguous_addresses": (audits.ambiguous_addresses, audits.AMBIGUOUS_ADDRESSES_SQL),
    "city_name_collisions": (audits.city_name_collisions, audits.CITY_NAME_COLLISIONS_SQL),
    "capacity_mismatch_readings": (audits.capacity_mismatch_readings, audits.CAPACITY_MISMATCH_READINGS_SQL),
    "stale_readings": (audits.stale_readings, audits.STALE_READINGS_SQL),
    "statement_date_shift": (audits.statement_date_shift, audits.STATEMENT_DATE_SHIFT_SQL),
    "unlocated_nantes_stations": (audits.unlocated_nantes_stations, audits.UNLOCATED_NANTES_STATIONS_SQL),
    "address_commune_matches": (audits.address_commune_matches, audits.ADDRESS_COMMUNE_MATCHES_SQL),
    "city_daily_availability": (analytics.city_daily_availability, analytics.CITY_DAILY_AVAILABILITY_SQL),
    "station_daily_occupancy": (analytics.station_daily_occupancy, analytics.STATION_DAILY_OCCUPANCY_SQL),
    "network_daily_summary": (analytics.network_daily_summary, analytics.NETWORK_DAILY_SUMMARY_SQL),
    "empty_full_station_days": (analytics.empty_full_station_days, analytics.EMPTY_FULL_STATION_DAYS_SQL),
    "station_empty_streaks": (analytics.station_empty_streaks, analytics.STATION_EMPTY_STREAKS_SQL),
    "station_lifecycle": (analytics.station_lifecycle, analytics.STATION_LIFECYCLE_SQL),
    "station_missing_days": (analytics.station_missing_days, analytics.STATION_MISSING_DAYS_SQL),
    "daily_new_and_gone_stations": (
        analytics.daily_new_and_gone_stations,
        analytics.DAILY_NEW_AND_GONE_STATIONS_SQL,
    ),
    "rolling_7day_bikes": (analytics.rolling_7day_bikes, analytics.ROLLING_7DAY_BIKES_SQL),
    "day_over_day_bike_change": (analytics.day_over_day_bike_change, analytics.DAY_OVER_DAY_BIKE_CHANGE_SQL),
    "weekday_occupancy_profile": (analytics.weekday_occupancy_profile, analytics.WEEKDAY_OCCUPANCY_PROFILE_SQL),
    "bike_count_outliers": (analytics.bike_count_outliers, analytics.BIKE_COUNT_OUTLIERS_SQL),
    "ebike_share_by_city_day": (analytics.ebike_share_by_city_day, analytics.EBIKE_SHARE_BY_CITY_DAY_SQL),
    "city_capacity_summary": (analytics.city_capacity_summary, analytics.CITY_CAPACITY_SUMMARY_SQL),
    "bikes_per_thousand_inhabitants": (
        analytics.bikes_per_thousand_inhabitants,
        analytics.BIKES_PER_THOUSAND_INHABITANTS_SQL,
    ),
    "top_cities_by_free_docks": (analytics.top_cities_by_free_docks, analytics.TOP_CITIES_BY_FREE_DOCKS_SQL),
    "top_stations_per_city": (analytics.top_stations_per_city, analytics.TOP_STATIONS_PER_CITY_SQL),
    "station_status_by_day": (analytics.station_status_by_day, analytics.STATION_STATUS_BY_DAY_SQL),
    "commune_coverage": (analytics.commune_coverage, analytics.COMMUNE_COVERAGE_SQL),
    "station_turnover_by_city_day": (
        analytics.station_turnover_by_city_day,
        analytics.STATION_TURNOVER_BY_CITY_DAY_SQL,
    ),
    "network_data_freshness": (analytics.network_data_freshness, analytics.NETWORK_DATA_FRESHNESS_SQL),
    "station_rebalancing_needs": (analytics.station_rebalancing_needs, analytics.STATION_REBALANCING_NEEDS_SQL),
    "commune_station_density": (analytics.commune_station_density, analytics.COMMUNE_STATION_DENSITY_SQL),
    "station_attribute_history": (versions.station_attribute_history, versions.STATION_ATTRIBUTE_HISTORY_SQL),
    "commune_population_history": (versions.commune_population_history, versions.COMMUNE_POPULATION_HISTORY_SQL),
    "commune_register_changes": (versions.commune_register_changes, versions.COMMUNE_REGISTER_CHANGES_SQL),
    "approx_top_communes_by_readings": (
        approx.approx_top_communes_by_readings,
        approx.APPROX_TOP_COMMUNES_BY_READINGS_SQL,
    ),
    "paris_positional_station_ids": (
        snapshot.paris_positional_station_ids,
        snapshot.PARIS_POSITIONAL_STATION_IDS_SQL,
    ),
    "nantes_continued_station_ids": (
        snapshot.nantes_continued_station_ids,
        snapshot.NANTES_CONTINUED_STATION_IDS_SQL,
    ),
    "station_hourly_profile": (readings.station_hourly_profile, readings.STATION_HOURLY_PROFILE_SQL),
    "city_rentals_by_hour": (readings.city_rentals_by_hour, readings.CITY_RENTALS_BY_HOUR_SQL),
    "city_service_level": (readings.city_service_level, readings.CITY_SERVICE_LEVEL_SQL),
    "station_history_as_known": (knowledge.station_history_as_known, knowledge.STATION_HISTORY_AS_KNOWN_SQL),
    "readings_without_station": (readings.readings_without_station, readings.READINGS_WITHOUT_STATION_SQL),
    "load_reconciliation": (reconciliation.load_reconciliation, reconciliation.LOAD_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    query, sql = CASES[name]
    root = data_dir(folder)
    assert_same_rows(query(spark, root), duck_views(root), sql)
