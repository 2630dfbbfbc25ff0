from wavefold.cli import main

main()
