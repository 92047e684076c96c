"""Tests for the corpus jobs' command-line interface."""

from lintel.cli import build_parser, discover_jobs
from lintel.llm import jobs


def test_parses_weights_as_json():
    args = build_parser(discover_jobs(jobs)).parse_args(
        ["language_mixture", "corpus", "--weights", '{"en": 3, "de": 1}']
    )
    assert (args.weights, args.size) == ({"en": 3, "de": 1}, 1.0)
