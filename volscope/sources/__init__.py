"""Readers and writers: raw tables with explicit schemas, vendor price files,
and result sinks."""

from volscope.sources.tables import read_table
from volscope.sources.prices import load_symbol_files, scan_prices, normalize_bars
from volscope.sources.sinks import write_results, scratch_root

__all__ = [
    "read_table",
    "load_symbol_files",
    "scan_prices",
    "normalize_bars",
    "write_results",
    "scratch_root",
]
