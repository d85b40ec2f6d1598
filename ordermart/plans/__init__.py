"""Multi-step plans: building the marts, incremental merges and partitioned exports."""
