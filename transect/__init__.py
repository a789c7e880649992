"""transect: Spark jobs for nematode field-sampling surveys.

Cleans field-app exports, links collections to lab isolations, plates and genotyping results,
resolves positions and altitudes, tags islands and trails, classifies outcomes, and produces
the survey table, its reports and duplicate audits, as DataFrame plans that scale out.
"""

from transect.config import DEFAULT_CONFIG, Box, SurveyConfig

__all__ = ["DEFAULT_CONFIG", "Box", "SurveyConfig"]
