"""Build and update the silver table, and reconcile the rows dropped by cleansing."""
