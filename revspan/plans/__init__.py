"""Domain plans: staging, identity resolution, marts, retention, reports, quality."""
