"""Readers, validators and writers for the raw inputs."""

from equistat.sources.feed import (
    FEED_SCHEMA,
    parse_feed,
    read_feed,
    read_feed_stream,
    read_item_lines_stream,
    split_feed,
)
from equistat.sources.params import read_sketch_specs, read_start_centers
from equistat.sources.points import (
    dataset_dimensions,
    read_labelled_points,
    valid_points,
)
from equistat.sources.point_files import (
    POINT_LINES_SCHEMA,
    judge_point_lines,
    read_point_lines,
    read_point_text,
    read_points,
)
from equistat.sources.text_points import format_point_line, write_points_text

__all__ = [
    "FEED_SCHEMA",
    "parse_feed",
    "read_feed",
    "read_feed_stream",
    "read_item_lines_stream",
    "split_feed",
    "read_sketch_specs",
    "read_start_centers",
    "dataset_dimensions",
    "read_labelled_points",
    "valid_points",
    "POINT_LINES_SCHEMA",
    "judge_point_lines",
    "read_point_lines",
    "read_point_text",
    "read_points",
    "format_point_line",
    "write_points_text",
]
