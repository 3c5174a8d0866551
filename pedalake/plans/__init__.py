"""Multi-step jobs: model builds, the daily refresh, backfills and incremental maintenance."""
