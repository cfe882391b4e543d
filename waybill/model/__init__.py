"""The marketplace's silver and gold tables, defined as DataFrame transformations."""
