"""Revenue, subscriber and user reports."""
