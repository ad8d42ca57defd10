"""Whole jobs and one (spark, base_dir) function per report."""
