"""End-to-end jobs: the silver and gold layers, the datamart build and the
analytical reports over the loan book."""
