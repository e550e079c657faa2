"""Outage queries with their parameters filled in, ready to run on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outagelens import catalog


def filter_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of facility 8055."""
    return catalog.filter_facility(spark, data_dir, facility_id="8055")


def filter_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of the generators labelled 1, of any facility."""
    return catalog.filter_generator(spark, data_dir, generator="1")


def filter_plant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of the first plant."""
    return catalog.filter_plant_key(spark, data_dir, plant_key=1)


def filter_plant_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of plants named after a ridge or, in French, energy."""
    return catalog.filter_plant_name(spark, data_dir, plant_name="ridge|ÉNERGIE")


def filter_start_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages that began in the first half of 2024."""
    return catalog.filter_start_range(spark, data_dir, start_date="2024-01-01", end_date="2024-06-30")


def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of facility 8055's Coldwater plants since 2023."""
    return catalog.filter_combined(spark, data_dir, facility_id="8055", plant_name="coldwater", start_date="2023-01-01")


def match_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of outages of facility 8055 since 2024."""
    return catalog.match_total(spark, data_dir, facility_id="8055", start_date="2024-01-01")


def sorted_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2001st to 3000th newest outages."""
    return catalog.sorted_page(spark, data_dir, page=3, limit=1000)


def query_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second page of 50 outages of facility 8055 since 2024."""
    return catalog.query_outages(spark, data_dir, page=2, limit=50, facility_id="8055", start_date="2024-01-01")
