"""Dataset tables and readers of landed delimited files."""
