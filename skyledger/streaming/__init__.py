"""Checkpointed streaming jobs: the consumer, the producers and the live monitors."""
