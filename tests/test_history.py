"""Saved reports of several generations; the report texts are made up for the test."""

import datetime

import pytest

from cropspark import schemas
from cropspark.sources.reports import report_history, report_rejects

OLD = "\ufeffYear,Max_NDVI, USDA_Yield_bu_acre ,Max_RVI,Max_Temp_C\r\n2019,0.8,170.5,0.4,31\r\n2020,0.7,nan,0.3,30\r\n2020,0.1,1,0.1,1\r\n2021,0.6,1"
NEW = "Max_Temp_C,Max_Temp,Year,Yield,Max_NDVI,Max_RVI\n88,29,2020,,0.75, +0.35 \n88,28,20x1,150,0.5,0.2\n88,27,2022,1e3,-0.5,.2\n"


@pytest.fixture
def reports(spark):
    def day(n):
        return datetime.datetime(2024, 1, n)

    rows = [(1, 7, day(1), OLD), (2, 7, day(2), NEW), (3, 7, day(3), "Year,Yield,Max_NDVI\n2019,1,1\n"), (4, 8, day(1), ""),
            (5, 9, day(1), OLD), (6, 9, day(1), NEW)]
    return spark.createDataFrame(rows, schemas.SAVED_REPORTS)


def test_latest_report_with_the_year_counts_whole(reports):
    found = {(r["site_id"], r["Year"]): tuple(r)[2:] for r in report_history(reports).collect()}
    assert found == {
        (7, 2019): (170.5, 0.8, 0.4, 31.0, 1), (7, 2020): (None, 0.75, 0.35, 29.0, 2), (7, 2022): (None, -0.5, None, 27.0, 2),
        (9, 2019): (170.5, 0.8, 0.4, 31.0, 5), (9, 2020): (None, 0.75, 0.35, 29.0, 6), (9, 2022): (None, -0.5, None, 27.0, 6)}


def test_first_line_of_a_repeated_year_counts(reports):
    found = {r["Year"]: r["Max_NDVI"] for r in report_history(reports.where("report_id = 1")).collect()}
    assert found == {2019: 0.8, 2020: 0.7}


def test_reports_without_a_column_are_named(reports):
    found = {r["report_id"]: r["missing"] for r in report_rejects(reports).collect()}
    assert found == {3: ["Max_RVI", "Max_Temp"], 4: ["Year", "Yield", "Max_NDVI", "Max_RVI", "Max_Temp"]}
