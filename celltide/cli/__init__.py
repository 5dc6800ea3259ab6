"""Command-line interface with one subcommand per batch job, stream and operational query."""
