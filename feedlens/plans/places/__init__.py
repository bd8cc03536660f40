"""Jobs that join the three feeds by place.

Mortality rows identify a place by name and vaccination rows by code. Only chronic-disease rows
have both, so they provide the name-to-code mapping.
"""
