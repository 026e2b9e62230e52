"""Column presets of the health-survey data model.

Every operator takes column names as parameters; these tuples are the survey's
defaults, kept in one place.
"""

# Target label of the survey (diabetes or pre-diabetes, 0/1).
TARGET = "Diabetes_binary"

# The 22 survey columns in the order of the survey extract.
SURVEY_COLUMNS = (
    "Diabetes_binary", "HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke",
    "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump",
    "AnyHealthcare", "NoDocbcCost", "GenHlth", "MentHlth", "PhysHlth", "DiffWalk",
    "Sex", "Age", "Education", "Income",
)

# Continuous measures; everything else in SURVEY_COLUMNS is an integer code.
MEASURES = ("BMI", "MentHlth", "PhysHlth")

# The 19 integer-coded columns (18 dimensions plus the target), in survey order.
CODE_COLUMNS = tuple(c for c in SURVEY_COLUMNS if c not in MEASURES)

# The 21 feature columns (all survey columns but the target).
FEATURE_COLUMNS = tuple(c for c in SURVEY_COLUMNS if c != TARGET)

# Logistic-regression feature set, in model order.
LR_FEATURES = (
    "Age", "Sex", "Education", "Income", "GenHlth", "HighBP", "HighChol", "Smoker",
    "PhysActivity", "BMI", "PhysHlth", "MentHlth",
)

# Random-forest feature set, in model order (also the flattened star's attribute order).
RF_FEATURES = (
    "Age", "Sex", "Education", "Income", "Smoker", "PhysActivity", "Fruits", "Veggies",
    "HvyAlcoholConsump", "GenHlth", "MentHlth", "PhysHlth", "DiffWalk", "HighBP",
    "HighChol", "CholCheck", "Stroke", "HeartDiseaseorAttack", "AnyHealthcare",
    "NoDocbcCost", "BMI",
)

# Default feature groups of the classification preparation: dimensions, then measures.
DEFAULT_DIMENSIONS = (
    "Age", "Sex", "Income", "Education", "GenHlth", "HighBP", "HighChol", "Smoker",
    "PhysActivity",
)
DEFAULT_MEASURES = ("BMI", "PhysHlth", "MentHlth")

# Star schema: dimension name -> (key column, attribute columns).
STAR_DIMENSIONS = {
    "dim_demographic": ("DemographicKey", ("Age", "Sex", "Education", "Income")),
    "dim_lifestyle": ("LifestyleKey", ("Smoker", "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump")),
    "dim_health_status": ("HealthStatusKey", ("GenHlth", "MentHlth", "PhysHlth", "DiffWalk")),
    "dim_medical_history": ("MedicalHistoryKey", ("HighBP", "HighChol", "CholCheck", "Stroke", "HeartDiseaseorAttack")),
    "dim_healthcare_access": ("HealthcareAccessKey", ("AnyHealthcare", "NoDocbcCost")),
}
FACT_TABLE = "fact_patient_health"
FACT_ID = "PatientID"
FACT_COLUMNS = (
    "PatientID", "DemographicKey", "LifestyleKey", "HealthStatusKey", "MedicalHistoryKey",
    "HealthcareAccessKey", "BMI", "Diabetes_binary",
)

# Cube presets.
CUBE_DIMENSIONS = ("Age", "Sex", "Smoker", "HighBP")
CUBE_SUPPORT = 1000
CUBE_TOP_N = 10
GROUP_DIMENSIONS = ("Age", "HighBP", "HighChol", "Smoker")
GROUP_SUPPORT = 2000
WIDE_CUBE_DIMENSIONS = (
    "Age", "Sex", "Education", "Income", "GenHlth", "HighBP", "HighChol", "Smoker",
    "PhysActivity", "DiffWalk",
)
STATE_CUBE_DIMENSIONS = ("state_code", "Age", "Sex", "HighBP")
STATE_CUBE_SUPPORT = 100

# Winsorizing quantiles.
WINSOR_LOW = 0.01
WINSOR_HIGH = 0.99

# Split defaults.
TEST_FRACTION = 0.2
SEED = 42

# Stored model identifiers.
LOGISTIC_MODEL_ID = "lr_2016a"
FOREST_MODEL_ID = "rf_2016a"
INTERCEPT_FEATURE = "__intercept__"
DEFAULT_THRESHOLD = 0.5
