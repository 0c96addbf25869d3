"""DataFrame-to-DataFrame operators: tables, changelogs, joins, payload decoding."""
