"""Change plans: the removals and additions needed to bring the catalog to its desired state.

Plans are only tables of proposed changes. This package never calls the service.
"""
