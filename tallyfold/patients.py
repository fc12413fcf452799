"""Column layout of the patient tables, passed as a parameter to operators, models and jobs."""

from tallyfold.layout import Layout

# Patient form fields in column order, mapped to whether each is numeric.
_FIELDS = {
    "genetic_markers": False,
    "autoantibodies": False,
    "family_history": False,
    "environmental_factors": False,
    "insulin_levels": True,
    "age": True,
    "bmi": True,
    "physical_activity": False,
    "dietary_habits": False,
    "blood_pressure": True,
    "cholesterol_levels": True,
    "waist_circumference": True,
    "blood_glucose_levels": True,
    "ethnicity": False,
    "socioeconomic_factors": False,
    "smoking_status": False,
    "alcohol_consumption": False,
    "glucose_tolerance_test": False,
    "history_of_pcos": False,
    "previous_gestational_diabetes": False,
    "pregnancy_history": False,
    "weight_gain_during_pregnancy": True,
    "pancreatic_health": True,
    "pulmonary_function": True,
    "cystic_fibrosis_diagnosis": False,
    "steroid_use_history": False,
    "genetic_testing": False,
    "neurological_assessments": True,
    "liver_function_tests": False,
    "digestive_enzyme_levels": True,
    "urine_test": False,
    "birth_weight": True,
    "early_onset_symptoms": False,
}

PATIENTS = Layout(
    id="record_id",
    target="target_class",
    features=tuple(_FIELDS),
    numerics=tuple(name for name, is_numeric in _FIELDS.items() if is_numeric),
)

# The column order of the labelled CSV exports.
INTAKE_COLUMNS = (PATIENTS.target, *PATIENTS.features)
