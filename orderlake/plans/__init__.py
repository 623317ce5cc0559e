"""The analytics jobs: staging, intermediates, marts, metrics, reports, churn."""
