"""End-to-end jobs that read tables from an input directory, apply operators and write to an output directory."""
