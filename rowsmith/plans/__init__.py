"""End-to-end jobs and named reports, each reading tables from a folder it is given."""
