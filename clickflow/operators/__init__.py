"""DataFrame -> DataFrame operators over event tables and report tables."""
