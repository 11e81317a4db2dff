"""Reports on the export, the stored products and their clusters, returned as DataFrames."""
