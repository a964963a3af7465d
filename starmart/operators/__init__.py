"""Generic DataFrame operators: keys, lookups, profiles, checks and graph reach."""
