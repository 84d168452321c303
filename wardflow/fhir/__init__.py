"""Landed FHIR R4 responses: validation, pagination and the resource table."""
