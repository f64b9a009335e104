"""Multi-step jobs: staging-to-raw loads, audited loads, restarts and replays."""
