"""End-to-end jobs. Each takes input tables and publishes its outputs together under one ``output`` folder."""
