"""Detection of linked accounts, duplicate users and proximity to blocked users."""
