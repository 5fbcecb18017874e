"""Jobs that ingest files and keep the warehouse tables up to date."""
