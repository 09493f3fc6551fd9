"""DataFrame -> DataFrame operators of the click-model job."""
