"""End-to-end jobs that read inputs and write tables, reports and models to output folders."""
