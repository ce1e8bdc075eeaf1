"""Jobs that load several tables in order, audit them and publish them together."""
