"""Readers and writers for the click log and the derived tables."""

from clickscope.sources.tables import (
    EXAM_CASES_SCHEMA,
    RAW_CLICK_SCHEMA,
    REC_TARGETS_SCHEMA,
    SEGMENT_POINTS_SCHEMA,
    read_exam_cases,
    read_rec_targets,
    read_segment_points,
    read_view_log,
    table_path,
)
from clickscope.sources.csv import read_csv_inferred, read_csv_table, write_csv_table

__all__ = [
    "EXAM_CASES_SCHEMA",
    "RAW_CLICK_SCHEMA",
    "read_csv_inferred",
    "REC_TARGETS_SCHEMA",
    "SEGMENT_POINTS_SCHEMA",
    "read_csv_table",
    "read_exam_cases",
    "read_rec_targets",
    "read_segment_points",
    "read_view_log",
    "table_path",
    "write_csv_table",
]
