"""Writers for catalog tables and for folders of CSV or JSON files."""
