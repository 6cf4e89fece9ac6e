"""Source formats for station data: index pages, CSV files, ZIP archives and tuple text."""
