"""Business rules as data: keyword lists, weights and thresholds.

These values decide which trials are screened in, how urgency is scored and how
the shortlist is balanced. They are kept together so that a team can review or
change a rule without touching the operators.
"""

from __future__ import annotations

# Trial status values as the registry writes them: approved, recruiting,
# recruitment finished, ended.
APPROVED = "승인완료"
RECRUITING = "모집중"
RECRUITED = "모집완료"
ENDED = "종료"
STATUS_WORDS = [APPROVED, RECRUITING, RECRUITED, ENDED]
ACTIVE_STATUSES = [APPROVED, RECRUITING]
CLOSED_STATUSES = [RECRUITED, ENDED]

# Navigation phrases of registry layout pages; two or more in a title mark it
# as page chrome rather than a trial. Crawled-row check (eight phrases).
GARBAGE_PHRASES = [
    "임상시험 정보", "식약처 승인 목록", "목록으로", "의약품 정보",
    "실시기관 정보", "대상자 선정기준", "대상자 제외기준", "연구설계 및 수행방법",
]
# Page check: the same eight plus the first-in-human field label.
LAYOUT_PAGE_PHRASES = GARBAGE_PHRASES + ["최초 사람대상 연구여부"]
MAX_TITLE_CHARS = 300

# Label that never becomes a field: the trial name is read from the title.
TITLE_LABEL = "임상시험명"

# Healthy-volunteer keywords, matched lower-cased against title and disease.
HEALTHY_KEYWORDS = [
    "건강한", "건강한 성인", "건강한 자원자", "생동성", "생물학적 동등성", "약동학적 특성",
    "BE 시험", "PK 시험", "건강한 피험자", "약동학", "생체이용률",
]
# Phase markers of bioequivalence and pharmacokinetic studies (upper-cased phase).
HEALTHY_PHASE_MARKERS = ["생동", "BE", "PK"]

# Investigator-initiated markers in phase or title (case-sensitive).
INVESTIGATOR_MARKERS = ["연구자 임상시험", "연구자주도", "연구자 주도", "IIT", "의사주도"]
# Hospital and university words in the sponsor name.
INSTITUTION_SPONSOR_WORDS = ["병원", "의료원", "센터", "의과대학", "대학교"]

# Phase spellings of phase 2 and later, searched anywhere, ignoring case.
PHASE2_PLUS_SPELLINGS = [
    "2상", "2a상", "2b상", "2/3상", "2-3상", "3상", "3a상", "3b상", "4상",
    "II상", "IIa상", "IIb상", "II/III상", "III상", "IIIa상", "IIIb상", "IV상",
]

# Premium screen thresholds.
MIN_DOMESTIC = 10
MIN_MONTHS = 12

# Allowed hand-entered contact statuses: no data, to contact, in contact,
# closed, negotiating, signed. Unmatched lead rows start at the first.
CONTACT_STATUSES = ["데이터없음", "컨택필요", "컨택중", "컨택종료", "계약진행중", "계약완료"]
DEFAULT_CONTACT_STATUS = CONTACT_STATUSES[0]

# Importance (A): points by status, then by the first phase substring found.
STATUS_POINTS = {RECRUITING: 15, APPROVED: 10}
PHASE_POINTS = [("3상", 15), ("2상", 10), ("1상", 5), ("생동", 3)]

# Difficulty (C): disease words for the base and the bonus.
SEVERE_DISEASE_WORDS = ["암", "종양", "malign", "cancer", "oncology", "희귀"]
NEURO_IMMUNE_WORDS = ["신경", "neurolog", "면역", "immun"]
RARE_WORDS = ["희귀", "rare", "orphan"]
FIRST_IN_HUMAN_WORDS = ["first-in-human", "fih", "최초 인체", "초회 인체"]

# Weight profiles of the urgency total (A, B, C, D).
WEIGHTS = {
    "baseline": (0.35, 0.25, 0.20, 0.20),
    "speed": (0.20, 0.35, 0.15, 0.30),
    "risk_avoid": (0.20, 0.25, 0.35, 0.20),
    "late_stage": (0.45, 0.20, 0.15, 0.20),
}
# Ranking profiles of the custom score (A, B, C, D).
RANKING_PROFILES = {
    "balanced_urgent": (0.25, 0.35, 0.25, 0.15),
    "diversified": (0.30, 0.25, 0.30, 0.15),
    "quality_first": (0.35, 0.20, 0.25, 0.20),
}
DEFAULT_PROFILE = "balanced_urgent"

# Component maxima used to normalise each score.
MAX_A, MAX_B, MAX_C, MAX_D = 30, 25, 25, 20

# Warning codes in output order.
WARN_PERIOD = "PERIOD_INVALID"
WARN_RECRUITED_EARLY = "IMPOSSIBLE_STATUS_RECRUITED_BEFORE_START"
WARN_STUCK = "STATUS_STUCK_POST_START"
WARN_OVERDUE = "RECRUITMENT_OVERDUE_AFTER_END"
WARN_TARGET = "TARGET_MISSING_OR_NONNUMERIC"
WARN_DISEASE = "DISEASE_GENERIC_INFO"

# Disease categories in test order; a later match replaces an earlier one.
DISEASE_CATEGORIES = [
    ("Cancer", ["암", "종양", "cancer", "tumor", "악성", "malign", "oncol", "carcinoma",
                "lymphoma", "leukemia"]),
    ("Cardiovascular", ["심", "혈관", "고혈압", "cardio", "vascular", "hypertension", "심근",
                        "심장"]),
    ("Neurological", ["신경", "뇌", "치매", "neuro", "brain", "dementia", "parkinson", "파킨슨",
                      "alzheimer"]),
    ("Immunology", ["면역", "류마티스", "immun", "rheumat", "자가면역", "autoimmune"]),
    ("Endocrine", ["당뇨", "내분비", "diabetes", "endocrin", "갑상선", "thyroid", "호르몬"]),
    ("Respiratory", ["호흡", "폐", "lung", "respiratory", "천식", "asthma", "copd"]),
    ("Rare_Disease", ["희귀", "rare", "orphan"]),
    ("Infectious", ["감염", "infection", "바이러스", "virus", "세균", "bacteria"]),
]
DEFAULT_CATEGORY = "Others"
CAPPED_CATEGORY = "Cancer"
CAPPED_SHARE = 0.7

# Shortlist defaults.
SHORTLIST_N = 100
MAX_WARNINGS = 15

# Crawl planning: overlap re-read below the high-water mark, sequence range
# per year, stop rules and the last year to plan.
RESUME_BUFFER = 10
SEQ_PER_YEAR = 100000
SEQ_MAX = 99999
DAILY_MISS_RUN = 20
FULL_MISS_RUN = 10
DETAIL_URL = "https://registry.example.org/trial/detail?clncTestSn="
MAX_SITES = 30
